"""Find license statements in texts by a set-similarity join with known ones.

Texts are cut into overlapping blocks of words, long ones for sentences and short
ones for names.  A block states a license if it holds nearly all distinct words of
one of its templates, in any order.  The join finds all such pairs without
comparing every block with every template:

* Template words are put in one order for all templates, the ones held by the
  fewest texts first.
* A block that misses at most ``m`` words of a template holds one of its first
  ``m + 1``.  Only these prefixes are matched, so most texts are never cut.
* A pair is left out if the block has too few template words, or if too few
  words follow the one that matched on either side.

What is left is compared in full.  Short statements that must stand word for
word are counted apart from the join, as phrases.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Phrases whose words stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License statements and their labels.
TEMPLATES = [
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "Mozilla Public License"),
    ("public-domain", "free and unencumbered software released into the public domain"),
]
# Share of a template's distinct words that a block must hold.
CONTAINED = 0.9
# Words in a block.  Blocks start every half block, so one at least holds a whole statement of up to half a block and a word.
BLOCKS = (8, 32)

# Runs of characters that separate words: ASCII ones that are neither letters nor digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASE = " (?i:" + "|".join(PHRASES) + ")(?= )"


def spaced_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def block_for(text: str) -> int:
    """The size of the smallest blocks of which one is sure to hold a statement."""
    words = len(spaced_words(text))
    return next(size for size in BLOCKS if words <= size // 2 + 1)


def phrase_words(text: str) -> list[str]:
    """A template's distinct words."""
    return sorted(set(spaced_words(text)))


def spaced(text: Column | str) -> Column:
    """The text's words, each between single spaces; one space for a text without words."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), GAPS, " ")


def count_words(spaced_text: Column) -> Column:
    return F.length(spaced_text) - F.length(F.replace(spaced_text, F.lit(" "), F.lit(""))) - 1


def add_phrases(df: DataFrame, text: str = "text") -> DataFrame:
    """Append ``n_words``, ``n_base`` (places where a phrase stands), the number
    of the first and last such word, and the phrases' labels as an array."""
    body = df.withColumn("_body", spaced(text)).withColumn("n_base", F.regexp_count("_body", F.lit(PHRASE)).cast("long"))
    found = F.col("n_base") > 0
    before = F.split("_body", PHRASE, 2)[0]
    # The longest start that a phrase follows ends before the last one.
    upto = F.regexp_extract("_body", f"(?s)^(.*){PHRASE}", 1)
    labels = [F.when(F.contains(F.lower("_body"), F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]
    return body.withColumns(
        {
            "n_words": count_words(F.col("_body")).cast("long"),
            "first_word": F.when(found, count_words(F.concat(before, F.lit(" ")))).cast("long"),
            "last_word": F.when(found, count_words(F.concat(upto, F.lit(" ")))).cast("long"),
            "_base": F.when(found, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")),
        }
    ).drop("_body")


def rare_first(words: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """All template words, the ones that the fewest texts hold first.

    At most one row for each template word reaches the driver."""
    known = sorted({w for _, text in templates for w in phrase_words(text)})
    held = words.select(F.explode(F.array_intersect(F.lit(known), "_words")).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in held.collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def prefix_rows(order: list[str], templates: list[tuple[str, str]]) -> list[tuple]:
    """One row for each word of each template's prefix: its place among the template's words, and the template."""
    place, rows = {w: i for i, w in enumerate(order)}, []
    for label, text in templates:
        own = sorted(phrase_words(text), key=place.__getitem__)
        needed = ceil(CONTAINED * len(own))
        rows += [(own[i], block_for(text), i, label, own, needed) for i in range(len(own) - needed + 1)]
    return rows


def blocks_of(words: str, size: int) -> Column:
    """Blocks of ``size`` words that start every half block, each with its size."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size // 2, F.lit(1)), F.lit(size // 2))
    return F.transform(starts, lambda i: F.struct(F.lit(size).alias("block"), F.slice(words, i, size).alias("words")))


def contained_templates(df: DataFrame, keys: list[str], text: str, templates: list[tuple[str, str]]) -> DataFrame:
    """``keys`` with the ``label`` and ``contained`` share of each template that a block of the text holds."""
    words = df.select(*keys, F.split(F.lower(F.trim(spaced(text))), " ").alias("_words"))
    order = rare_first(words, templates)
    rows = prefix_rows(order, templates)
    prefixes = df.sparkSession.createDataFrame(rows, "word string, block int, place int, label string, template array<string>, needed int")
    rare = F.lit(sorted({word for word, *_ in rows}))
    blocks = F.filter(F.concat(*[blocks_of("_words", size) for size in BLOCKS]), lambda b: F.arrays_overlap(b["words"], rare))
    cut = words.where(F.arrays_overlap("_words", rare)).select(*keys, F.inline(blocks))
    # The intersection keeps the common order of all template words.
    sets = cut.select(*keys, "block", F.array_intersect(F.lit(order), "words").alias("_set"))
    matched = sets.select("*", F.posexplode("_set").alias("_at", "word")).join(F.broadcast(prefixes), ["word", "block"])
    follow = F.least(F.size("template") - F.col("place"), F.size("_set") - F.col("_at"))
    likely = matched.where((F.size("_set") >= F.col("needed")) & (follow >= F.col("needed")))
    common = F.size(F.array_intersect("template", "_set"))
    return likely.where(common >= F.col("needed")).select(*keys, "label", (common / F.size("template")).alias("contained"))


def find_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Append the figures of :func:`add_phrases`, ``base_labels``, ``labels`` and ``score``.

    ``base_labels`` are those of phrases in the text, ``labels`` these and the
    ones that the join finds; both are sorted and joined by commas, and empty
    if there are none.  ``score`` is the largest share of a statement that one
    block holds, from ``CONTAINED`` to 1, and 0 without any.

    Words are runs of ASCII letters, digits and all other characters above
    ASCII; case does not count.  A null or empty text has no words.  Rows that
    share a key, or have none, are each judged by their own text.  Columns
    already named like the new ones are replaced; an empty table stays empty.
    """
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    # Numbers for names, so that no column of the caller's clashes with one made here.
    numbered = {c: f"c{i}" for i, c in enumerate(df.columns)}
    rows = df.toDF(*numbered.values())
    key, text = numbered[key], numbered[text]
    found = contained_templates(rows.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_digest"), text), ["_key", "_digest"], text, templates)
    found = found.groupBy("_key", "_digest").agg(F.collect_set("label").alias("_labels"), F.max("contained").alias("_contained"))
    own = add_phrases(rows, text).withColumn("_own_digest", F.xxhash64(text))
    joined = own.join(found, own[key].eqNullSafe(found["_key"]) & (F.col("_own_digest") == F.col("_digest")), "left")
    both = F.when(F.col("_labels").isNull(), F.col("_base")).otherwise(F.array_union("_base", "_labels"))
    return joined.select(
        *[F.col(n).alias(c) for c, n in numbered.items() if c not in names],
        *names[:4],
        F.array_join(F.array_sort(F.array_distinct("_base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_contained", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's license statements."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return find_licenses(documents).drop("text")
