"""Small tables that the tests of the corpus operators share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, token_ids string, kept string, start string"


def prose(seed: int, words: int) -> str:
    """Made-up English-looking text."""
    rnd = random.Random(seed)
    common = "the of and to in a is that it was for on with as at".split()
    rare = ["".join(rnd.choice("abcdefghilmnoprstu") for _ in range(rnd.randint(4, 9))) for _ in range(words)]
    lines, at = [], 0
    while at < words:
        n = rnd.randint(6, 14)
        lines.append(" ".join(rnd.choice(common) if rnd.random() < 0.4 else rare[i] for i in range(at, min(at + n, words))) + ".")
        at += n
    return "\n".join(lines)


@pytest.fixture(scope="session")
def odd_rows():
    """Rows with nulls in every column, empty, blank, very long and repeated texts, and repeated keys."""
    base = prose(1, 120)
    texts = [base, base, base.replace("the", "a", 1), prose(2, 90) + "\n" + base, "", " \n\t ", None, "x" * 70_000, "Ünï ½ ² 日本 🎉", "a\x1cb  c <|endoftext|> d"]
    rows = [(i, t, "en", f"host{i % 2}", len(t or ""), "s", None, "t", "k", "b") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "host1", 1, "s", None, "t", "k", "b"), (None, base, None, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
