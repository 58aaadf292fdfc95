"""Jobs over the raw feed and the universe: price and benchmark tables,
bar checks, revisions, delivery merges, profiles and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.jobs import common
from tidemark.sources import bars
from tidemark.sources.profiles import latest_profiles
from tidemark.sources.storage import fresh_path, latest_by_key, standing_path
from tidemark.sources.tables import Tables
from tidemark.sources.versions import VersionedTable, newest_refresh

# Deliveries fetched at or after this instant form the incoming batch of the
# delivery merge; earlier ones built the stored table.
DELIVERY_CUTOFF = "2026-01-30 00:00:00+00:00"

PRICE_COLUMNS = ["symbol", "date", "close", "volume"]
PRICE_SCHEMA = "symbol string, date date, close double, volume long"


def read_universe_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct member symbols of the universe file, exactly as written."""
    return bars.read_universe(Tables(spark, root).constituents)


def price_store(spark: SparkSession, table: str) -> VersionedTable:
    return VersionedTable(spark, table, PRICE_SCHEMA, partition_by="symbol", order_by=("date",))


def price_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Refresh the per-symbol price table and return the refreshed rows.

    The table stands from run to run, one for each landed folder unless
    ``table`` names another.  A run adds a version with the symbols that it has
    bars for; results of earlier runs stay readable.  :func:`stored_prices`
    gives the whole table.
    """
    store = price_store(spark, table or standing_path(spark, "prices", root))
    return store.read([store.add(common.prices(spark, root))]).select(*PRICE_COLUMNS)


def stored_prices(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The price table as of version ``upto``, by default the newest: each symbol's rows from its latest refresh."""
    return newest_refresh(price_store(spark, table).changes(upto)).select(*PRICE_COLUMNS)


def assert_unique_dates(df: DataFrame) -> None:
    """Fail when a date appears twice (the benchmark is keyed by date)."""
    dup = df.groupBy("date").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"benchmark holds date {dup[0]['date']} twice")


def benchmark_table(spark: SparkSession, root: str) -> DataFrame:
    """Extract the benchmark into its own table keyed by date and return it."""
    path = fresh_path(spark, "benchmark")
    bench = common.benchmark(spark, root)
    bench.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    assert_unique_dates(stored)
    return stored.select(*PRICE_COLUMNS)


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every raw bar that breaks a bar rule, with its reasons."""
    bad = bars.validate_bars(Tables(spark, root).bar_feed)
    path = fresh_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose close the vendor revised between deliveries."""
    return bars.bar_revisions(Tables(spark, root).bar_feed)


def unlisted_feed_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Feed symbols outside the universe, which the price refresh drops."""
    t = Tables(spark, root)
    return bars.unlisted_feed_symbols(t.bar_feed, t.constituents)


def latest_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """The current company profile per symbol."""
    return latest_profiles(Tables(spark, root).profiles).select(
        "symbol", "fetched_at", "sector", "industry", "currency", "employees"
    )


def delivery_counts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Per symbol of the batch: keys inserted, updated (close or volume
    differs, null equal to null) and unchanged against ``existing``."""
    old = existing.select("symbol", "date", F.col("close").alias("_old_close"), F.col("volume").alias("_old_volume"), F.lit(True).alias("_present"))
    joined = batch.join(old, ["symbol", "date"], "left")
    same = F.col("close").eqNullSafe(F.col("_old_close")) & F.col("volume").eqNullSafe(F.col("_old_volume"))
    return joined.groupBy("symbol").agg(
        F.count_if(F.col("_present").isNull()).alias("inserted"),
        F.count_if(F.col("_present").isNotNull() & ~same).alias("updated"),
        F.count_if(F.col("_present").isNotNull() & same).alias("unchanged"),
    )


def merge_price_delivery(spark: SparkSession, root: str, cutoff: str = DELIVERY_CUTOFF) -> DataFrame:
    """Upsert the deliveries fetched after ``cutoff`` into the price table
    built from earlier ones; return inserted, updated and unchanged keys per
    symbol.

    The stored table keeps each row's ``fetched_at``, so that a row is replaced
    only by a later delivery, and re-applying a batch changes nothing.
    """
    t = Tables(spark, root)
    universe = bars.read_universe(t.constituents)
    at = F.lit(cutoff).cast("timestamp")
    before = bars.refresh_prices(t.bar_feed.where(F.col("fetched_at") < at), universe, keep_version=True)
    batch = bars.refresh_prices(t.bar_feed.where(F.col("fetched_at") >= at), universe, keep_version=True)

    store = delivery_store(spark, fresh_path(spark, "price_store"))
    built = store.read([store.add(before)])
    return delivery_counts(built, store.read([store.add(batch)]))


def delivery_store(spark: SparkSession, table: str) -> VersionedTable:
    """Delivered prices by version; :func:`bars.latest_bars` of them is the price table."""
    return VersionedTable(spark, table, f"{PRICE_SCHEMA}, fetched_at timestamp")


def price_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """What each day's deliveries changed in the price table, and how much of it was revised later.

    Every day on which something was fetched becomes a version of the stored
    table.  One pass over each price's history gives the figures of all versions.
    """
    t = Tables(spark, root)
    rows = bars.clean_bars(t.bar_feed).join(bars.read_universe(t.constituents).select("symbol"), "symbol", "left_semi")
    rows = rows.withColumn("refreshed_on", F.date_from_unix_date(F.expr("cast(floor(unix_seconds(fetched_at) / 86400) as int)")))
    latest = latest_by_key(rows, ["symbol", "date", "refreshed_on"], "fetched_at", ["close", "volume"])
    # One row a day, bounded by the calendar.
    days = rows.select("refreshed_on").distinct().withColumn("version", F.row_number().over(Window.orderBy("refreshed_on")).cast("long"))
    store = delivery_store(spark, fresh_path(spark, "price_versions"))
    store.add_all(latest.join(F.broadcast(days), "refreshed_on"))
    return version_changes(store.changes()).join(F.broadcast(days), "version", "right").fillna(0).select(
        "refreshed_on", "symbols", "rows", "inserted", "updated", "revised_later"
    )


def version_changes(changes: DataFrame) -> DataFrame:
    """Per ``version`` of a price table: what it holds, what it inserted and updated, and what later versions revise.

    ``changes`` holds at most one row per key and version."""
    history = Window.partitionBy("symbol", "date").orderBy("version")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    changes = changes.withColumn("_now", F.struct("close", "volume"))
    dated = changes.select(
        "symbol",
        "version",
        F.lead("version").over(history).alias("_until"),
        (F.row_number().over(history) == 1).alias("_new"),
        F.col("_now").eqNullSafe(F.lag("_now").over(history)).alias("_same"),
        (~F.col("_now").eqNullSafe(F.last("_now").over(whole))).alias("_revised"),
    )
    # A price that is revised later counts from its version on until the next one of its key.
    steps = F.array(
        F.struct("version", F.col("_new").cast("int").alias("inserted"), (~F.col("_new") & ~F.col("_same")).cast("int").alias("updated"), F.col("_revised").cast("int").alias("open")),
        F.struct(F.col("_until").alias("version"), F.lit(0).alias("inserted"), F.lit(0).alias("updated"), (-F.col("_revised").cast("int")).alias("open")),
    )
    per_version = dated.select(F.inline(steps)).where("version is not null").groupBy("version").agg(*[F.sum(c).alias(c) for c in ("inserted", "updated", "open")])
    first_seen = changes.groupBy("symbol").agg(F.min("version").alias("version")).groupBy("version").agg(F.count("*").alias("_symbols"))
    # One row a version.
    so_far = Window.orderBy("version")
    return per_version.join(first_seen, "version", "left").select(
        "version",
        F.sum(F.coalesce("_symbols", F.lit(0))).over(so_far).alias("symbols"),
        F.sum("inserted").over(so_far).alias("rows"),
        "inserted",
        "updated",
        F.sum("open").over(so_far).alias("revised_later"),
    )


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per universe member: price rows, last price date, which financials
    exist and the reason it would be skipped."""
    t = Tables(spark, root)
    members = bars.read_universe(t.constituents)
    per_symbol = common.prices(spark, root).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("price_rows"), F.max("date").alias("last_date")
    )
    files = t.financial_files.select(F.col("path").alias("_path"), F.lit(True).alias("has_file"))
    income = (
        t.statement_lines.where(F.col("statement") == "income")
        .select("symbol")
        .distinct()
        .withColumn("has_statements", F.lit(True))
    )
    report = (
        members.join(per_symbol, "symbol", "left")
        .withColumn("_path", F.concat(F.lit("financials/"), F.col("symbol"), F.lit(".csv")))
        .join(files, "_path", "left")
        .join(income, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("price_rows", F.lit(0)).cast("long").alias("price_rows"),
            "last_date",
            F.coalesce("has_file", F.lit(False)).alias("has_file"),
            F.coalesce("has_statements", F.lit(False)).alias("has_statements"),
        )
    )
    status = (
        F.when(F.col("price_rows") == 0, F.lit("no_prices"))
        .when(~F.col("has_file") & ~F.col("has_statements"), F.lit("no_financials"))
        .otherwise(F.lit("ok"))
    )
    return report.withColumn("status", status)
