"""Whiten vectors: project them on the principal components of their distribution
and scale each component to unit variance.

The centred rows are indexed into blocks of an MLlib block matrix.  The product of
its transpose with itself is the scatter matrix, whose eigenvectors the driver
computes; multiplying the blocks by the whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.storage import fresh_path
from tidemark.sources.tables import read_table

COMPONENTS = 8
# Entries are rounded down to whole steps, and raised by OFFSET.
STEPS = 1024
OFFSET = 100_000
# Larger entries would outgrow the exact sums.
LARGEST = 2.0**20
# Rows of a block, and blocks whose scatter one task adds up.
BLOCK_ROWS = 1024
GROUP_BLOCKS = 64
# Components with a smaller share of the largest variance count as empty.
LEAST_VARIANCE = 1e-12

# An id holds the number of the task that gave it above so many bits, and counts up below.
PART_BITS = 33


def stored_steps(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The usable rows of ``df`` with their vector in steps (``_x``) and a number from 0 (``_row``), and the number after the last.

    Numbers may be left out.  The rows are stored once, so that they keep their
    numbers however often a task runs."""
    spark = df.sparkSession
    # A comparison with null is null, one with NaN or infinity false.
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))) & (F.size(vector) > 0)
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    folder = fresh_path(spark, "whitening")
    df.where(usable).withColumns({"_x": steps, "_id": F.monotonically_increasing_id()}).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # One row for each length, and one for each writing task.
    lengths = stored.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    parts = stored.groupBy(F.shiftright("_id", PART_BITS).alias("_part")).agg(F.max("_id").alias("last")).orderBy("_part").collect()
    starts = [0]
    for part in parts:
        starts.append(starts[-1] + part["last"] % (1 << PART_BITS) + 1)
    shifts = spark.createDataFrame([(p["_part"], start) for p, start in zip(parts, starts)], "_part long, _start long")
    numbered = stored.where(F.size("_x") == (lengths[0]["length"] if lengths else 0)).withColumn("_part", F.shiftright("_id", PART_BITS))
    row = F.col("_start") + F.col("_id").bitwiseAND((1 << PART_BITS) - 1)
    return numbered.join(F.broadcast(shifts), "_part").withColumn("_row", row).drop("_id", "_part", "_start"), starts[-1]


def centred_blocks(vectors: DataFrame, means: list[float], rows: int) -> BlockMatrix:
    """The block matrix of the vectors less their mean; rows left out are zero."""
    centred = F.zip_with("_x", F.lit(means), lambda x, m: x - m)
    indexed = MLUtils.convertVectorColumnsFromML(vectors.select("_row", array_to_vector(centred).alias("vector")), "vector")
    # Kept, as the product asks for the blocks' places first; lost blocks are made again from the stored rows.
    return IndexedRowMatrix(indexed, rows, len(means)).toBlockMatrix(BLOCK_ROWS, len(means)).persist(StorageLevel.MEMORY_AND_DISK)


def scatter_matrix(centred: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself.

    Each group of blocks is transposed into rows of its own.  The product then
    holds one small matrix a group, instead of one that takes every block."""
    size = centred.numCols()

    def transposed(block):
        (row, _), m = block
        return (row // GROUP_BLOCKS, row), DenseMatrix(m.numCols, m.numRows, m.toArray().ravel())

    groups = -(-centred.numRows() // (BLOCK_ROWS * GROUP_BLOCKS))
    turned = BlockMatrix(centred.blocks.map(transposed), size, BLOCK_ROWS, groups * size, centred.numRows()).persist(StorageLevel.MEMORY_AND_DISK)
    return turned.multiply(centred).blocks.map(lambda block: block[1].toArray()).treeReduce(np.add)


def project(centred: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """Each row's products with the columns of ``onto``, as ``_at`` and ``whitened``."""
    spark = SparkSession.active()
    matrix = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), *onto.shape)

    def rows(block):
        (row, _), m = block
        return [(row * BLOCK_ROWS + i, values) for i, values in enumerate(m.toArray().tolist())]

    return spark.createDataFrame(centred.multiply(right).blocks.flatMap(rows), "_at long, whitened array<double>", verifySchema=False)


def largest_error(whitened: DataFrame, size: int) -> float:
    """The largest absolute entry of the whitened rows' covariance less the identity."""
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    column = lambda i: F.col("whitened")[i]
    found = whitened.agg(*[F.covar_pop(column(i), column(j)).alias(f"v{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The rows whose vector can be used, with ``whitened`` and what belongs to it.

    Entries are first rounded down to 1,024ths and raised by 100,000, so that
    sums are exact.  ``whitened`` holds the vector's ``components`` first
    whitened components, by falling variance; ``explained`` is each one's share
    of the variance.  ``n`` is the number of rows, ``deviation`` the sum over
    all entries of ``(n * x - sum of x) ** 2``, and ``identity_error`` the
    largest entry by which the covariance of ``whitened`` differs from the
    identity.

    Rows are left out if their vector is null or empty, holds a null, a
    non-finite entry or one of a million or more, or is of another length than
    most.  Repeated rows count and are returned each.  If the vectors vary in
    fewer directions, there are fewer components; without any rows the result
    is empty.  Columns already named like the new ones are replaced.
    """
    names = ("whitened", "explained", "n", "deviation", "identity_error")
    numbered = {c: f"c{i}" for i, c in enumerate(df.columns)}
    vectors, rows = stored_steps(df.toDF(*numbered.values()), numbered[vector])
    own = [F.col(n).alias(c) for c, n in numbered.items() if c not in names]
    sums = vectors.select(F.posexplode("_x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        none = F.array().cast("array<double>")
        return vectors.select(*own, none.alias("whitened"), none.alias("explained"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"), F.lit(0.0).alias("identity_error"))
    n = sums[0]["n"]
    centred = centred_blocks(vectors, [r["s"] / n for r in sums], rows)
    variances, directions = np.linalg.eigh(scatter_matrix(centred) / n)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_VARIANCE * max(variances[-1], 1.0)]
    away = F.zip_with("_x", F.lit([r["s"] for r in sums]), lambda x, s: (n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + a * a).cast("decimal(38,0)"))
    error = 0.0
    if order:
        folder = fresh_path(df.sparkSession, "whitening")
        project(centred, directions[:, order] / np.sqrt(variances[order])).write.parquet(folder)
        whitened = df.sparkSession.read.parquet(folder)
        # Rows left out are in the blocks too.
        joined = vectors.join(whitened, F.col("_row") == F.col("_at"))
        error = largest_error(joined, len(order))
    else:
        joined = vectors.withColumn("whitened", F.array().cast("array<double>"))
    return joined.select(
        *own,
        "whitened",
        F.lit([float(variances[i] / variances.sum()) for i in order]).cast("array<double>").alias("explained"),
        F.lit(n).cast("long").alias("n"),
        deviation.alias("deviation"),
        F.lit(error).alias("identity_error"),
    )


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's whitened components, one a row.

    A deviation beyond the range of a long integer is null."""
    done = whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    parts = done.select("vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"), "n", "deviation", "identity_error")
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )
