"""Near-duplicate vectors by lattice hashing.

A vector is projected at random into eight dimensions, and the nearest point
of the lattice E8 there is its cell.  Several projections give several tables,
and in each of them the vector also enters the neighbouring cells it lies
nearest to.  Vectors that share a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.sources.storage import fresh_path
from tidemark.sources.tables import read_table

COSINE = 0.93
# With these, one pair in a thousand at the threshold shares no cell, and far
# fewer above it; of unrelated vectors about one pair in a hundred does.
TABLES = 12
CELLS = 4
# How far apart in the lattice a distance of one lies in each dimension.
SCALE = 1.0
# Cells with more vectors are divided, and the parts compared two by two.
PART_ROWS = 256


def nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and a next nearest point with whole coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    order = np.argsort(-np.abs(off), axis=1)
    rows, step = np.arange(len(x)), np.where(off >= 0, 1.0, -1.0)

    def moved(*places: int) -> np.ndarray:
        point = near.copy()
        for place in places:
            point[rows, order[:, place]] += step[rows, order[:, place]]
        return point

    odd = (near.sum(axis=1) % 2 != 0)[:, None]
    return np.where(odd, moved(0), near), np.where(odd, moved(1), moved(0, 1))


def cells_of(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE, seed: int = 11) -> np.ndarray:
    """For each unit vector and table the hashes of the nearest lattice cell and
    of the neighbours next to the vector, as vectors x tables x cells."""
    planes = np.random.default_rng(seed).standard_normal((tables, vectors.shape[1], 8)) * scale
    factors = np.random.default_rng(seed + 1).integers(1, 2**62, 8, dtype=np.int64) * 2 + 1
    found = np.empty((len(vectors), tables, CELLS), dtype=np.int64)
    for table in range(tables):
        x = vectors @ planes[table]
        # E8 is the even points and the same points moved by a half in each coordinate.
        points = [*nearest_even(x), *(p + 0.5 for p in nearest_even(x - 0.5))]
        for i, point in enumerate(points):
            found[:, table, i] = ((2 * point).astype(np.int64) * factors).sum(axis=1) * 64 + table
    return found


def unit_vectors(raw: pd.Series) -> np.ndarray:
    """Vectors of one length, from their components' bytes, in double precision."""
    x = np.frombuffer(b"".join(raw), dtype="<f8").reshape(len(raw), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def pack_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components as bytes; null for vectors that can't be compared."""
    for frame in frames:
        raw = []
        for values in frame.pop("vector"):
            x = np.array([] if values is None else values, dtype="<f8") + 0.0
            raw.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        yield frame.assign(raw=raw)


def add_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, alike in frame.groupby(frame["raw"].str.len()):
            yield alike.assign(codes=list(cells_of(unit_vectors(alike["raw"])).reshape(len(alike), -1)))


def compare_cells(frame: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs within each cell of the frame, summed up by vector.

    Each pair counts only in the lowest of all the cells that it shares.
    Returns for each vector the copies of those it links to, and a link to
    the first vector that it is connected with here.
    """
    found = []
    for _, alike in frame.groupby(frame["raw"].str.len()):
        alike = alike.sort_values(["cell", "low", "high", "node"], kind="stable")
        x, codes = unit_vectors(alike["raw"]), None
        groups = alike.groupby(["cell", "low", "high"], sort=False).ngroup().to_numpy()
        own, code, whole = alike["own"].to_numpy(), alike["code"].to_numpy(), (alike["low"] == alike["high"]).to_numpy()
        left, ahead = np.arange(len(alike)), 0
        while len(left):
            ahead += 1
            left = left[left < len(alike) - ahead]
            left = left[groups[left] == groups[left + ahead]]
            # Parts of a divided cell are compared within themselves in groups of their own.
            a = left[whole[left] | (own[left] != own[left + ahead])]
            a = a[np.einsum("ij,ij->i", x[a], x[a + ahead]) >= COSINE]
            if not len(a):
                continue
            if codes is None:
                codes = cells_of(x)
            one, other = codes[a], codes[a + ahead]
            shared = (one[:, :, :, None] == other[:, :, None, :]).any(axis=3)
            lowest = np.where(shared, one, np.iinfo(np.int64).max).min(axis=(1, 2))
            a = a[lowest == code[a]]
            found.append(pd.DataFrame({"a": alike["node"].to_numpy()[a], "b": alike["node"].to_numpy()[a + ahead], "n": alike["copies"].to_numpy()[a + ahead], "m": alike["copies"].to_numpy()[a]}))
    if not found:
        return pd.DataFrame({"node": [], "n_links": [], "first": []})
    pairs = pd.concat(found)
    nodes, ends = np.unique(np.concatenate([pairs["a"], pairs["b"]]), return_inverse=True)
    a, b = ends[: len(pairs)], ends[len(pairs) :]
    links = np.bincount(a, weights=pairs["n"], minlength=len(nodes)) + np.bincount(b, weights=pairs["m"], minlength=len(nodes))
    first = np.arange(len(nodes))
    while True:
        before = first.copy()
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        first = first[first]
        if (first == before).all():
            return pd.DataFrame({"node": nodes, "n_links": links.astype(np.int64), "first": nodes[first]})


def similar_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Append ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length link if their cosine is at least 0.93.
    ``component_id`` is the smallest key that links lead to, and the vector
    with that key is kept.  A null, empty or zero vector, one with null or
    non-finite components, and one without label or key link with nothing.
    Equal vectors are compared once for all of them.  Rows that share a key
    count as one in components.  An empty table stays empty.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("node"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    folder = fresh_path(spark, "vectors")
    rows.mapInPandas(pack_vectors, "node long, label string, raw binary").write.parquet(folder)
    packed = spark.read.parquet(folder).where("node is not null and label is not null and raw is not null")
    classes = packed.groupBy("label", "raw").agg(F.min("node").alias("first"), F.count("*").alias("copies"))

    coded = classes.select(F.col("first").alias("node"), "label", "raw", "copies").mapInPandas(
        add_cells, "node long, label string, raw binary, copies long, codes array<long>"
    )
    folder = fresh_path(spark, "vector-cells")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    cells = coded.select("node", "label", F.length("raw").alias("size"), F.explode("codes").alias("code"))
    cells = cells.select("node", "label", "code", F.xxhash64("label", "size", "code").alias("cell"))
    parts = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    placed = cells.join(parts, "cell").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        placed.join(coded.select("node", "label", "raw", "copies"), ["node", "label"])
        .select("node", "raw", "copies", "code", "cell", "own", "low", "high", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(tasks)).alias("bundle"))
        .groupBy("bundle")
        .applyInPandas(compare_cells, "node long, n_links long, first long")
        .checkpoint()
    )
    copies = packed.join(classes, ["label", "raw"]).select("node", "first", "copies")
    linked = compared.groupBy("node").agg(F.sum("n_links").alias("n"))
    counts = copies.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "node", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).groupBy("node").agg(F.max("n_links").alias("n_links"))
    links = compared.select(F.col("node").alias("a"), F.col("first").alias("b")).union(copies.select("node", "first"))
    found = counts.join(components(links), "node", "left")
    kept = df.drop("n_links", "component_id", "kept")
    return (
        kept.join(found, kept[key] == found["node"], "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component", kept[key]))
        .withColumn("kept", F.col("component_id").eqNullSafe(kept[key]))
        .drop("node", "component")
    )


def vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links, component and whether it stays."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    return similar_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
