"""Periodic runs against a search of every start and period."""

import random

import numpy as np

from tidemark.llm.runs import add_runs, find_runs, run_report, runs_of_texts


def plain_runs(words):
    """Every maximal stretch with period q and enough words whose smallest period is q."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        start = 0
        for x in range(n - q + 1):
            if x == n - q or words[x] != words[x + q]:
                length = x - start + q
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = x + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def drawn(rnd):
    """Made-up words with loops inside loops, breaks and repeated passages."""
    letters = "abcdefghijklmnop"[: rnd.choice([1, 2, 3, 16])]
    words = []
    while len(words) < rnd.randint(0, 500):
        part = [rnd.choice(letters) for _ in range(rnd.choice([1, 2, 5, 8, 9, 12, 13, 30, 60]))]
        for _ in range(rnd.choice([1, 1, 2, 3, 4])):
            part = part * rnd.choice([1, 1, 2, 3, 4]) + [rnd.choice(letters)] * rnd.choice([0, 0, 1])
            part = part[: rnd.choice([len(part), 400])]
        words += part
    return words


def test_runs_equal_a_plain_search():
    rnd = random.Random(4)
    texts = [drawn(rnd) for _ in range(250)]
    done = runs_of_texts([" ".join(t) for t in texts])
    assert sum(len(plain_runs(t)) for t in texts) > 200
    for words, (runs, collapsed) in zip(texts, done):
        assert runs == plain_runs(words)
        repeated = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_each_period_is_found_at_its_shortest_run():
    for period in range(1, 300):
        words = np.concatenate((-1 - np.arange(40), np.resize(np.arange(period), max(24, 3 * period)), 1000 + np.arange(7)))
        assert find_runs(words) == [(40, max(24, 3 * period), period)]


def test_long_texts_and_words_of_one_kind():
    same, nested = " ".join(["word"] * 300_000), " ".join((["a"] * 30 + ["b"]) * 5_000)
    (runs, collapsed), (inner, _) = runs_of_texts([same, nested])
    assert runs == [(0, 300_000, 1)] and collapsed == "word"
    assert len(inner) == 5_001 and (0, 155_000, 31) in inner


def test_runs_of_odd_rows(odd_documents, no_documents, odd_rows):
    rows = add_runs(odd_documents).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert row.runs == [] and row.collapsed_text == b" ".join((row.text or "").encode().split()).decode()
    assert add_runs(no_documents).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    texts = ["x y " * 12 + "- " + "a b c " * 12 + "- " + "d e f " * 12, "nothing here", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third = run_report(table).orderBy("doc_id").collect()
    # 36 words of period 3 and 24 of period 2 hold 12 periods each; the first to start counts.
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 24, 2, 12_000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert third.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
