"""Sinks and the work area: per-symbol tables, the latest row per key, and artifacts stored once per input.

Tables that standing jobs refresh grow by versions (see
:mod:`tidemark.sources.versions`).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WORK_SUBDIR = "tidemark"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that write intermediate tables put them below it, so every executor
    sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{WORK_SUBDIR}/{name}/{uuid.uuid4().hex}"


def write_and_release(df: DataFrame, path: str) -> DataFrame:
    """Store a table and read it back.

    The shuffles that made it are deleted once it is written; otherwise they
    would fill the executors' disks until the session's end."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def write_by_symbol(
    df: DataFrame,
    path: str,
    order_by: tuple[str, ...] = ("date",),
    fmt: str = "parquet",
    partition_col: str = "symbol",
) -> None:
    """Write one partition folder per symbol, rows in ``order_by`` order.

    Existing symbols that ``df`` does not hold are kept; symbols it holds are
    replaced.  Rows are first shuffled by symbol, so each task writes whole
    symbols and files stay few.
    """
    (
        df.repartition(partition_col)
        .sortWithinPartitions(partition_col, *order_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def version_key(df: DataFrame, version: str, payload: list[str]) -> Column:
    """A fixed-width ordering key: the version first, then a 64-bit hash of
    the payload, packed into one ``decimal(38,0)``.

    Ordering by it is ordering by version; rows tied on version but holding
    different values get distinct keys, so each aggregate over the same key
    picks its value from the same row.  Being fixed-width, it keeps the
    aggregate on Spark's hash-based path instead of a sort.
    """
    dtype = df.schema[version].dataType.simpleString()
    v = F.col(version)
    if dtype.startswith("timestamp"):
        v = F.unix_micros(v)
    elif dtype == "date":
        v = F.unix_date(v)
    dec = "decimal(38,0)"
    spread = F.lit(str(2**64)).cast(dec)
    offset = F.lit(str(2**63)).cast(dec)
    tie = F.xxhash64(*[F.col(c) for c in payload]).cast(dec) + offset if payload else F.lit(0).cast(dec)
    return v.cast(dec) * spread + tie


def latest_by_key(df: DataFrame, keys: list[str], version: str, payload: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Exact repeats collapse; differing rows tied on ``version`` resolve to one
    of them, the same one for every column.  The aggregate has a partial
    (map-side) phase, which collapses repeated deliveries of a hot key
    inside each task before the shuffle.
    """
    keyed = df.withColumn("_order", version_key(df, version, payload))
    return keyed.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col("_order")).alias(c) for c in [version, *payload]]
    )


def standing_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder below the work root of a table that runs over the landed
    folder ``root`` keep up to date."""
    return f"{work_root(spark)}/{WORK_SUBDIR}/standing/{name}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    jpath, fs = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification
    times): equal digests mean the same input data."""
    digest = hashlib.sha1()
    for path in sorted(paths):
        jpath, fs = _fs(spark, path)
        digest.update(path.encode())
        if not fs.exists(jpath):
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:20]


def mark_done(spark: SparkSession, marker: str) -> None:
    """Create an empty file."""
    jpath, fs = _fs(spark, marker)
    fs.create(jpath, True).close()


def _done_versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(name[: -len(".done")] for name in child_names(spark, folder) if name.endswith(".done"))


def stored_version(spark: SparkSession, kind: str, key: str) -> str | None:
    """The completed stored copy of an artifact, or None."""
    folder = f"{work_root(spark)}/{WORK_SUBDIR}/{kind}/{key}"
    done = _done_versions(spark, folder)
    return f"{folder}/{done[0]}" if done else None


def materialized(spark: SparkSession, kind: str, key: str, write) -> str:
    """The path of a stored artifact (a table or a model) for ``key``.

    The first call writes it with ``write(path)`` into a new folder and then
    drops a completion marker beside it; later calls, in this or another
    job, find the marker and reuse the stored copy.  A run that stops midway
    leaves no marker, so the next call writes a fresh copy instead of
    reading a partial one.  Keys should include :func:`input_fingerprint`.
    """
    found = stored_version(spark, kind, key)
    if found is not None:
        return found
    folder = f"{work_root(spark)}/{WORK_SUBDIR}/{kind}/{key}"
    version = uuid.uuid4().hex
    path = f"{folder}/{version}"
    write(path)
    mark_done(spark, f"{folder}/{version}.done")
    return path


def read_partitioned(
    spark: SparkSession, path: str, partition_col: str = "symbol", merge_schema: bool = False, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table partitioned by ``partition_col``, keeping that column a
    string (partition discovery would otherwise turn an all-digit ticker
    into a number).

    With ``schema`` a table that holds no files yet, or whose folder does not
    exist, reads as empty; otherwise the schema is taken from the files.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    inferred = schema if schema is not None else reader.parquet(path).schema
    fields = [
        StructField(f.name, StringType(), True) if f.name == partition_col else f
        for f in inferred.fields
    ]
    return reader.schema(StructType(fields)).parquet(path)
