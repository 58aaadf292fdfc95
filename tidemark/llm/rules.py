"""Quality rules for documents: repetition within a text, and lines that a
host repeats across its documents.

Lines are normalised and hashed, and each is counted by the number of distinct
texts of its host that hold it.  Lines above the limit are boilerplate in all
texts but the first: they are taken out, and a document that has too little
left without them goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A line is boilerplate if at least so many texts of its host hold it, however many the host has.
LINE_TEXTS = 20
# A document is depleted if boilerplate lines hold more than this share of its words.
MAX_BOILERPLATE = 0.8

SPACE = r"[ \t-\r]+"
HAS_WORD = r"[^ \t-\r]"
SYMBOLS = r"[#*$%&|<>]+"


def words_of(text: Column | str) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def paired_hashes(column: str, ahead: int) -> Column:
    """Hash each element with the one so many places ahead."""
    rest = F.slice(column, ahead + 1, F.greatest(F.size(column), F.lit(1)))
    return F.zip_with(column, rest, lambda a, b: F.xxhash64(a, b))


def add_repeated_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """Append how many words lie in windows of eight that the text holds twice or more.

    Hashes of one word are paired into hashes of two, four and eight.  Every
    step is a column of its own, so that each is computed once per text.
    """
    steps = df.withColumn("_1", F.transform(words, lambda w: F.xxhash64(w)))
    steps = steps.withColumn("_2", paired_hashes("_1", 1)).withColumn("_4", paired_hashes("_2", 2)).withColumn("_8", paired_hashes("_4", 4))
    steps = steps.withColumn("_8", F.slice("_8", 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))))
    ordered = F.sort_array(F.transform("_8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = steps.withColumn("_places", F.when(F.size(F.array_distinct("_8")) < F.size("_8"), ordered))
    twins = F.zip_with(
        "_places", F.slice("_places", 2, F.size("_places")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    )
    # Each window adds the words up to the next one's start, eight at most.
    covered = F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(twins))),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["at"], F.lit(WINDOW))).alias("n"), i.alias("at")),
        lambda s: s["n"],
    )
    return steps.withColumn(name, F.when(F.col("_places").isNotNull(), covered).otherwise(0).cast("long")).drop("_1", "_2", "_4", "_8", "_places")


def add_text_figures(df: DataFrame, text: str = "text") -> DataFrame:
    """Append the counts that the rules on single texts use.

    A null text has no words, lines or symbols.  Columns already named like
    the new ones are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = df.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").withColumns(
        {"_words": words_of(body), "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(HAS_WORD))}
    )
    figures = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    return add_repeated_words(figures, "_words", "n_repeat_words").drop("_words", "_lines")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def hash_of(host: Column | str) -> Column:
    return F.xxhash64(F.isnull(host), host)


def line_words(df: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """One row per document and line, with the line's place, normalised hash and number of words."""
    lines = F.transform(F.split(F.lower(F.col(text)), "\n"), words_of)
    hashed = F.transform(lines, lambda w, i: F.struct(F.xxhash64(w).alias("line"), F.size(w).alias("words"), i.alias("at")))
    return df.select(
        F.col(key).alias("_key"),
        hash_of(host).alias("_host"),
        F.xxhash64(text).alias("_text"),
        F.explode(F.filter(hashed, lambda l: l["words"] > 0)).alias("_l"),
    ).select("_key", "_host", "_text", "_l.*")


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """Line hashes that too many distinct texts of one host hold, per host, and the first of these texts.

    Copies of a text count once, so that a document is not taken for
    boilerplate because it was delivered many times.  The first text is the
    one with the smallest key; it keeps the line, so that one of a group of
    near copies stays whole.
    """
    held = lines.groupBy("_host", "line", "_text").agg(F.min("_key").alias("_key"))
    first = F.min(F.struct(F.isnull("_key"), "_key", "_text"))["_text"]
    return held.groupBy("_host", "line").agg(F.count("*").alias("_holders"), first.alias("_first")).where(F.col("_holders") >= LINE_TEXTS).drop("_holders")


def apply_rules(df: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Append the text figures, ``boilerplate_words``, ``base_failed``, ``kept`` and ``cleaned_text``.

    ``cleaned_text`` is the text without its boilerplate lines; all other
    figures are those of the whole text.
    ``kept`` is false for a document that fails the rules on its own text, and
    for one that boilerplate lines deplete.  A null or empty text has no words
    and fails.  Rows that share a key, or have none, are each judged by their
    own text.  An empty table stays empty.
    """
    names = ("boilerplate_words", "base_failed", "kept", "cleaned_text")
    lines = line_words(df, key, host, text)
    found = lines.join(boilerplate_lines(lines), ["_host", "line"]).where("_text != _first")
    # A set, as the same row may come several times.
    taken = found.groupBy("_key", "_host", "_text").agg(F.collect_set(F.struct("at", "words")).alias("_taken"))
    taken = taken.withColumn("boilerplate_words", F.aggregate("_taken", F.lit(0).cast("long"), lambda n, l: n + l["words"]))
    figures = add_text_figures(df.drop(*names), text).withColumns({"_own_host": hash_of(host), "_own_text": F.xxhash64(text)})
    same = figures[key].eqNullSafe(taken["_key"]) & (F.col("_own_host") == F.col("_host")) & (F.col("_own_text") == F.col("_text"))
    # Both verdicts read a column from either side of the join.  A filter on them
    # then stays above it, and doesn't compute all figures a second time below.
    failed = F.when(F.col("boilerplate_words") >= 0, base_failed())
    limit = F.when(F.col("base_failed"), -1).otherwise(MAX_BOILERPLATE * F.col("n_words"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_taken")["at"])
    rest = F.array_join(F.transform(places, lambda i: F.col("_lines")[i]), "\n")
    return (
        figures.join(taken, same, "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", F.col("boilerplate_words") <= limit)
        .withColumn("_lines", F.when(F.col("_taken").isNotNull(), F.split(text, "\n")))
        .withColumn("cleaned_text", F.when(F.col("_taken").isNull(), F.col(text)).otherwise(rest))
        .drop("_key", "_host", "_text", "_own_host", "_own_text", "_taken", "_lines")
    )


def rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's figures and verdict."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return apply_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words"
    )
