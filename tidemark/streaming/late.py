"""Late sessions: bars that first arrive after newer sessions of the same
symbol were already delivered.

A session ``(symbol, d)`` first arrives at ``F`` (its smallest fetched_at).
It is late when some session of the symbol dated after ``d`` arrived
strictly before ``F``.  For each late session the report gives the newest
session seen before it and how many seen sessions lie after it.

First arrivals are a min-aggregate (map-side combined, so the benchmark's
repeated deliveries collapse per task).  A symbol holds at most one entry per
session date, so its window is bounded by the trading calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.versions import VersionedTable, newest_refresh
from tidemark.streaming.ingest import add_batch, read_landing, run_until_caught_up

ARRIVAL_SCHEMA = "symbol string, trade_date date, first_fetched_at timestamp"
LATE_SCHEMA = "symbol string, trade_date date, fetched_at timestamp, newest_seen date, lag_sessions long"


def first_arrivals(bars: DataFrame) -> DataFrame:
    """``symbol, trade_date, first_fetched_at`` for every dated session."""
    return (
        bars.where(F.col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )


def late_sessions(arrivals: DataFrame) -> DataFrame:
    """Late sessions from first arrivals (``symbol, trade_date, first_fetched_at``).

    A session is late if a newer one of its symbol arrived at an earlier
    instant.  Only the late ones are then joined with their symbol's
    arrivals, to count the newer sessions that were seen before them.
    """
    arrived = F.unix_micros("first_fetched_at")
    earlier = Window.partitionBy("symbol").orderBy(arrived).rangeBetween(Window.unboundedPreceding, -1)
    late = arrivals.withColumn("newest_seen", F.max("trade_date").over(earlier)).where("newest_seen > trade_date")
    seen = arrivals.select("symbol", F.col("trade_date").alias("_day"), F.col("first_fetched_at").alias("_at"))
    newer = late.join(seen, "symbol").where("_at < first_fetched_at and _day > trade_date")
    return newer.groupBy("symbol", "trade_date", F.col("first_fetched_at").alias("fetched_at"), "newest_seen").agg(
        F.count("*").alias("lag_sessions")
    )


def earliest(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("symbol", "trade_date").agg(F.min("first_fetched_at").alias("first_fetched_at"))


def late_tracker(spark: SparkSession, arrivals_table: str, late_table: str, apply_prices=None):
    """Micro-batch handler: add the batch's first arrivals to the stored ones,
    of which the earliest per session counts, then recompute the late sessions
    of the symbols the batch touched; each symbol's newest ones count.

    ``apply_prices``, a price upsert handler, applies the same batch to the
    price table first, so late sessions are reported and still applied.
    """
    arrivals = VersionedTable(spark, arrivals_table, ARRIVAL_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if apply_prices is not None:
            apply_prices(batch, batch_id)
        fresh = first_arrivals(batch)
        touched = fresh.select("symbol").distinct()

        add_batch(arrivals, fresh, earliest)
        late = late_sessions(earliest(arrivals.changes().join(touched, "symbol", "left_semi")))
        # Every touched symbol gets a row, so that one whose sessions are no
        # longer late is cleared too; these rows are filtered on read.
        markers = touched.select(
            "symbol",
            F.lit(None).cast("date").alias("trade_date"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("date").alias("newest_seen"),
            F.lit(None).cast("long").alias("lag_sessions"),
        )
        add_batch(VersionedTable(spark, late_table, LATE_SCHEMA), late.unionByName(markers), newest_refresh)

    return handle


def track_late_bars(
    spark: SparkSession,
    landing: str,
    schema,
    arrivals_table: str,
    late_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    apply_prices=None,
) -> StreamingQuery:
    """Stream landed bar deliveries and maintain the late-session report."""
    stream = read_landing(spark, landing, schema, files_per_batch)
    return run_until_caught_up(stream, late_tracker(spark, arrivals_table, late_table, apply_prices), checkpoint)


def stored_late_sessions(spark: SparkSession, late_table: str) -> DataFrame:
    return (
        newest_refresh(VersionedTable(spark, late_table, LATE_SCHEMA).changes())
        .where(F.col("trade_date").isNotNull())
        .select("symbol", "trade_date", "fetched_at", "newest_seen", "lag_sessions")
    )

