"""Deal a corpus into shards that all hold the same mixture of sources.

Rows are put in a seeded random order within each source.  A row's rank over
its source's size is its fraction of the way through that source; sorting all
rows by this fraction interleaves the sources in proportion, and cutting the
order into equal stretches gives every shard the whole corpus's mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SHARDS = 16


def unit_interval(*columns: Column | str) -> Column:
    """A hash of the columns as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def add_rank(df: DataFrame, group: str | None, place: str, order: list[str], buckets: int) -> DataFrame:
    """Append ``_rank``, each row's exact number from 0 in its group by
    ``place`` (0 to 1) and then ``order``, and ``_of``, the group's size.

    The places are cut into equal buckets that are counted and sorted apart
    from each other, so that a group of any size spreads over all tasks.
    """
    groups = [group] if group else []
    cut = df.withColumn("_bucket", F.least(F.floor(F.col(place) * buckets), F.lit(buckets - 1)).cast("int"))
    within = Window.partitionBy(*groups)
    before = within.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        *groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(within).alias("_of")
    )
    number = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(place, *order))
    return (
        cut.join(offsets, [*groups, "_bucket"])
        .withColumn("_rank", F.col("_before") + number - 1)
        .drop("_bucket", "_before")
    )


def interleave(df: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Append ``shard``, from 0, and ``slot``, the row's place in it from 0.

    Shards differ by at most one row, and so does a source's count in them
    from its share, but for rounding.  The same rows, seed and shard count
    give the same shards.  A null source counts as one source; null and
    repeated keys are dealt like any others; an empty table stays empty.
    Columns already named ``shard`` or ``slot`` are replaced.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.drop("shard", "slot").withColumns(
        {
            "_source": F.xxhash64(F.col(source).isNull(), source),
            "_shuffled": unit_interval(F.lit(seed), key),
        }
    )
    ranked = add_rank(rows, "_source", "_shuffled", [key], buckets)
    # Each source starts at a point of its own, or all small ones would meet in one shard.
    start = unit_interval(F.lit(seed), "_source")
    placed = ranked.withColumn("_fraction", (F.col("_rank") + start) / F.col("_of")).drop("_rank", "_of")
    ordered = add_rank(placed, None, "_fraction", ["_source", "_shuffled", key], buckets)
    return ordered.withColumn("shard", F.expr(f"cast(_rank * {shards} div _of as int)")).select(
        *rows.drop("_source", "_shuffled").columns,
        "shard",
        # The first rank of shard s is s * rows / shards, rounded up.
        F.expr(f"_rank - (shard * _of + {shards - 1}) div {shards}").alias("slot"),
    )


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size, digest, shard and place in the shard."""
    documents = read_table(spark, root, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return interleave(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
