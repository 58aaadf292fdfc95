"""Whitened vectors against the same steps in numpy."""

import numpy as np
import pytest

from tidemark.llm import whitening
from tidemark.llm.whitening import whiten


def expected(vectors, components=8):
    x = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64) + 100_000
    n = len(x)
    centred = x - x.sum(axis=0) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    far = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    return centred @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / n), far


def check(rows, vectors, components=8):
    whitened, explained, far = expected(vectors, components)
    found = np.array([r.whitened for r in rows])
    signs = np.sign((found * whitened).sum(axis=0))
    np.testing.assert_allclose(found, whitened * signs, atol=1e-7)
    np.testing.assert_allclose(rows[0].explained, explained, rtol=1e-9)
    assert [int(r.deviation) for r in rows] == far
    assert all(r.n == len(vectors) and r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("block_rows, group_blocks", [(1024, 64), (16, 2)])
def test_vectors_are_whitened(spark, monkeypatch, block_rows, group_blocks):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(whitening, "GROUP_BLOCKS", group_blocks)
    drawn = np.random.default_rng(5).normal(size=(300, 12)) @ np.random.default_rng(6).normal(size=(12, 12))
    vectors = drawn.astype(np.float32).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(5)
    check(whiten(table).orderBy("vec_id").collect(), vectors)
    check(whiten(table, components=3).orderBy("vec_id").collect(), vectors, 3)


def test_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(7)
    good = rng.normal(size=(40, 4)).tolist()
    good.append(good[0])
    odd = [None, [], [1.0, None, 2.0, 3.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0], [1e30, 0.0, 0.0, 0.0]]
    rows = [(v, f"{i}", 1, "n") for i, v in enumerate(good + odd)]
    done = whiten(spark.createDataFrame(rows, "embedding array<double>, _row string, _at int, n string")).collect()
    done.sort(key=lambda r: int(r._row))
    assert [r.embedding for r in done] == good
    check(done, good, 4)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0])], schema)).collect()
    assert [(r.whitened, int(r.deviation), r.n) for r in same] == [([], 0, 2)] * 2
