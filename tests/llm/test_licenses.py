"""License statements against plain counts and a comparison of all blocks with all templates."""

import random
import re
from math import ceil

from tidemark.llm.licenses import CONTAINED, PHRASES, TEMPLATES, block_for, find_licenses, phrase_words


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def phrases_in(text):
    words = words_of(text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), {label for _, label in found}


def joined_plainly(text):
    words, labels, best = words_of(text), set(), 0.0
    for label, template in TEMPLATES:
        own, size = set(phrase_words(template)), block_for(template)
        for start in range(0, max(len(words), 1), size // 2):
            held = len(own & set(words[start : start + size]))
            if held >= ceil(CONTAINED * len(own)):
                labels.add(label)
                best = max(best, held / len(own))
    return labels, best


def check(row):
    n_words, n_base, first, last, base = phrases_in(row.text)
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, n_base, first, last)
    assert row.base_labels == ",".join(sorted(base))
    labels, best = joined_plainly(row.text)
    assert row.labels == ",".join(sorted(labels | base))
    assert row.score == (1.0 if base else best)
    return labels


def drawn(rnd):
    """Made-up texts with whole, broken and shuffled statements between other words."""
    parts = []
    for _ in range(rnd.randint(0, 6)):
        parts += rnd.choices("the of a zürich mit 2 license under permission by nd PUBLIC".split(), k=rnd.randint(0, 40))
        words = re.split(r"\b", rnd.choice([t for _, t in TEMPLATES] + list(PHRASES)))
        if rnd.random() < 0.3:
            words.pop(rnd.randrange(len(words)))
        if rnd.random() < 0.2:
            rnd.shuffle(words)
        parts.append("".join(words) if rnd.random() < 0.7 else "".join(words).upper())
    return rnd.choice([" ", "\n", " -- "]).join(parts)


def test_statements_equal_a_full_comparison(spark):
    rnd = random.Random(6)
    texts = [drawn(rnd) for _ in range(400)] + ["cc by cc by", "All rights reserved", "all rights reservedly", "ccby, CC\x1cBY!"]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    assert len(set().union(*[check(row) for row in rows])) == len({label for label, _ in TEMPLATES})


def test_every_template_is_found_alone_and_inside_a_long_text(spark):
    rows = [(i, pad + text + pad, label) for i, pad in enumerate(["", " word" * 1001 + " "]) for label, text in TEMPLATES]
    for row in find_licenses(spark.createDataFrame(rows, "doc_id long, text string, expected string")).collect():
        assert row.expected in row.labels.split(",") and row.score == 1.0


def test_licenses_of_odd_rows(odd_documents, no_documents, odd_rows):
    clashing = odd_documents.withColumnsRenamed({"lang": "labels", "source": "_labels", "n_chars": "label"})
    for table in (odd_documents, clashing):
        rows = find_licenses(table).collect()
        assert len(rows) == len(odd_rows)
        for row in rows:
            check(row)
    assert find_licenses(no_documents).count() == 0
