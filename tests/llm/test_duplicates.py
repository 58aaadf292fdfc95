"""Similarity joins and repeated passages against comparisons of all pairs."""

import random

import numpy as np

from corpus_pipeline import drop_near_copies
from tidemark.llm import ngram_join, repeats
from tidemark.llm.graph import components
from tidemark.llm.ngram_join import similar_sets
from tidemark.llm.repeats import earlier_passages, remove_repeats
from tidemark.llm.vector_join import similar_vectors

from .conftest import prose


def lowest_reachable(keys, links):
    found = {k: k for k in keys}
    while True:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300), (200, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = lowest_reachable({k for link in links for k in link}, links)
    assert found == {k: v for k, v in expected.items() if k != 300}


def shingle_set(text, n=3):
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def test_join_finds_every_link(spark, odd_documents, no_documents):
    rnd, texts = random.Random(4), []
    for i in range(30):
        words = prose(i % 8, rnd.choice([4, 15, 60, 200]) if i < 8 else 150).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rnd.randint(0, 1 + len(words) // 40)):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(50)}"
            texts.append(" ".join(copy))
    drawn = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 90 * len(a | b)]
    expected = lowest_reachable(range(len(texts)), links)
    assert links
    for row in similar_sets(drawn).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
    odd = similar_sets(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in odd} == {i: 0 if i in (1, 2) else i for i in [*range(10), None]}
    assert similar_sets(no_documents).count() == 0


def test_pipeline_drops_copies_with_four_fifths_of_their_five_word_runs(spark):
    rnd, texts = random.Random(8), []
    for i in range(60):
        words = prose(40 + i, rnd.choice([8, 30, 150])).split()
        texts.append(" ".join(words))
        for _ in range(2):
            copy = [*words, f"w{rnd.randrange(50)}"]
            for _ in range(rnd.randint(0, len(words) // 30)):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(50)}"
            texts.append(" ".join(copy))
    sets = [shingle_set(t, 5) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    expected = lowest_reachable(range(len(texts)), links)
    assert any(len(sets[i]) < 9 and sets[i] != sets[j] for i, j in links)
    drawn = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in drop_near_copies(spark, drawn, "").collect()} == {i for i, first in expected.items() if i == first}


def test_large_groups_of_near_copies_stay_together(spark):
    rnd, words = random.Random(5), prose(3, 120).split()
    texts = []
    for i in range(450):
        copy = list(words)
        copy[rnd.randrange(len(copy))] = f"w{i}"
        texts.append((i, " ".join(copy)))
    rows = similar_sets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}


def test_variants_of_one_text_all_link_to_it(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "KEY_ROWS", 3)
    monkeypatch.setattr(ngram_join, "PILOTS", 1)
    rnd, words = random.Random(7), prose(9, 300).split()
    texts = [" ".join(words)]
    for i in range(60):
        copy = list(words)
        for place in rnd.sample(range(5, 295, 10), 5):
            copy[place] = f"v{i}w{place}"
        texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 90 * len(a | b)]
    assert sum(j == 0 for _, j in alike) == 60 and len(alike) < 80
    rows = similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}


def test_vectors_link_by_label_and_cosine(spark):
    rnd, rows = np.random.default_rng(6), []
    for group in range(20):
        base = rnd.standard_normal(32)
        for _ in range(6):
            rows.append((len(rows), (base + rnd.standard_normal(32) * rnd.choice([0, 0.1, 0.25])).tolist(), group % 3))
    strange = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 5]
    rows += [(1000 + i, v, 0) for i, v in enumerate(strange)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' as kept")
    links = []
    for i, (_, a, la) in enumerate(rows[:120]):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if la == lb and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links.append((i, j))
    expected = lowest_reachable([r[0] for r in rows], links)
    done = similar_vectors(table).collect()
    assert len(done) == len(rows) and links
    for row in done:
        assert row.component_id == expected[row.vec_id] and row.kept == (row.vec_id == row.component_id)
        assert row.n_links == sum(row.vec_id in link for link in links)
    assert similar_vectors(table.limit(0)).count() == 0


def test_merged_transforms_find_the_same_passages(monkeypatch):
    for seed in range(12):
        rnd = random.Random(seed)
        base, strings = bytes(rnd.choice(b"ab\0\xff") for _ in range(300)), []
        for _ in range(12):
            start = rnd.randrange(250)
            strings.append(base[start : start + rnd.randint(1, 160)])
        owners = np.array([rnd.randint(0, 6) for _ in strings])
        monkeypatch.setattr(repeats, "SHARD_BYTES", rnd.choice([50, 300, 10**6]))
        first = {}
        for s, o in zip(strings, owners):
            for i in range(len(s) - 49):
                first[s[i : i + 50]] = min(first.get(s[i : i + 50], 99), o)
        expected = [[i for i in range(len(s) - 49) if first[s[i : i + 50]] < o] for s, o in zip(strings, owners)]
        assert [sorted(p) for p in earlier_passages(strings, owners)] == expected


def plain_removal(rows):
    """Bytes left and removed for each row, by looking up every string of 50 bytes."""
    first = {}
    data = [(k, (t or "").encode()) for k, t in rows]
    for k, b in data:
        if k is not None:
            for i in range(len(b) - 49):
                first[b[i : i + 50]] = min(first.get(b[i : i + 50], k), k)
    for k, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if k is not None and first[b[i : i + 50]] < k:
                gone[i : i + 50] = b"\1" * 50
        yield k, bytes(x for x, g in zip(b, gone) if not g), sum(gone), len([r for r in bytes(gone).split(b"\0") if r])


def test_removal_equals_a_plain_lookup(odd_documents, no_documents, odd_rows):
    done = remove_repeats(odd_documents).collect()
    found = sorted((str(r.doc_id), bytes(r.text), r.n_removed, r.n_spans) for r in done)
    assert found == sorted((str(k), *rest) for k, *rest in plain_removal([r[:2] for r in odd_rows]))
    assert any(r.n_removed for r in done) and remove_repeats(no_documents).count() == 0


def test_removal_hands_back_the_disk_of_its_steps(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    rnd = random.Random(3)
    # Letters drawn for the test.
    texts = [(i, "".join(rnd.choices("abcdefghijklmnop ", k=400))) for i in range(30)]
    before = disk.getAllFiles().size()
    done = remove_repeats(spark.createDataFrame([*texts, (900, texts[5][1])], "doc_id long, text string"))
    assert disk.getAllFiles().size() <= before
    assert {r.doc_id: r.n_removed for r in done.where("n_removed > 0").collect()} == {900: 400}


def test_whole_characters_stay(spark):
    passage = "é" * 40
    rows = [(1, "ab" + passage + "è"), (2, "x" + passage + "ê")]
    texts = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()}
    assert texts == {1: rows[0][1], 2: "xê"}
