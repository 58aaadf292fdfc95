"""Daily bars: from the raw vendor feed to clean price tables.

The vendor re-delivers whole histories, so the feed holds the same
``(symbol, trade_date)`` many times, and the benchmark is re-delivered with
every batch of symbols.  Every job here collapses repeats with an aggregate
that has a map-side phase (``max`` of a struct led by ``fetched_at``), so a
hot key such as the benchmark is reduced inside each map task before any
shuffle, and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null
from tidemark.sources.storage import latest_by_key

# First session kept in the price tables.
HISTORY_START = "2010-01-01"
# Ticker of the market benchmark.
BENCHMARK_SYMBOL = "SPY"

PRICE_COLUMNS = ["symbol", "date", "close", "volume"]


def read_universe(constituents: DataFrame) -> DataFrame:
    """Distinct member symbols exactly as written (no trimming, no case change)."""
    return constituents.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def clean_bars(bar_feed: DataFrame, start: str = HISTORY_START) -> DataFrame:
    """Rows with a session date on or after ``start``; NaN closes become null.

    Keeps ``fetched_at`` so later steps can pick the vendor's current view.
    """
    return bar_feed.where(F.col("trade_date").isNotNull() & (F.col("trade_date") >= F.lit(start).cast("date"))).select(
        "symbol",
        F.col("trade_date").alias("date"),
        nan_to_null("close").alias("close"),
        "volume",
        "fetched_at",
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per ``(symbol, date)``: the latest delivery wins.

    Exact repeats collapse; differing rows tied on the latest ``fetched_at``
    resolve deterministically by value.
    """
    return latest_by_key(bars, ["symbol", "date"], "fetched_at", ["close", "volume"])


def refresh_prices(bar_feed: DataFrame, universe: DataFrame, start: str = HISTORY_START, keep_version: bool = False) -> DataFrame:
    """The clean daily price table of universe members.

    One row per ``(symbol, date)`` with ``symbol, date, close, volume``;
    members without bars give no rows.  The semi-join against the universe
    is planned by Spark: a broadcast when the member list is small, a
    shuffle join otherwise.
    """
    latest = latest_bars(clean_bars(bar_feed, start))
    members = latest.join(universe.select("symbol"), "symbol", "left_semi")
    cols = PRICE_COLUMNS + (["fetched_at"] if keep_version else [])
    return members.select(*cols)


def refresh_benchmark(bar_feed: DataFrame, symbol: str = BENCHMARK_SYMBOL, start: str = HISTORY_START) -> DataFrame:
    """The benchmark's daily history, one row per date; missing dates stay absent.

    Its size is bounded by the trading calendar (about 252 rows a year),
    not by the number of symbols, so later steps may broadcast it.
    """
    own = clean_bars(bar_feed.where(F.col("symbol") == symbol), start)
    return latest_bars(own).select(*PRICE_COLUMNS)


# Bar rules and their reason codes, in reporting order.
BAR_RULES = ("no_date", "no_close", "bad_close", "bad_range", "bad_volume")


def bar_faults(bar_feed: DataFrame) -> Column:
    """Array of the reason codes a raw bar breaks, in rule order."""
    close = F.col("close")
    checks = [
        F.when(F.col("trade_date").isNull(), F.lit("no_date")),
        F.when(close.isNull() | F.isnan(close), F.lit("no_close")),
        F.when(~F.isnan(close) & (close <= 0), F.lit("bad_close")),
        F.when(F.col("high") < F.col("low"), F.lit("bad_range")),
        F.when(F.col("volume") < 0, F.lit("bad_volume")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_bars(bar_feed: DataFrame) -> DataFrame:
    """Every raw bar that breaks a rule, repeats included, with its reasons."""
    return (
        bar_feed.select(
            "symbol",
            "trade_date",
            "fetched_at",
            nan_to_null("close").alias("close"),
            bar_faults(bar_feed).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def bar_revisions(bar_feed: DataFrame) -> DataFrame:
    """Sessions whose close differs between deliveries.

    Null and NaN closes count as one value, "missing".  A group qualifies
    with at least two delivery times and two distinct close values.

    Rows are reduced to one for each delivery time first.  Both aggregates hold
    numbers only, so Spark combines them by hash before it shuffles anything.
    """
    group = ["symbol", "trade_date"]
    bars = bar_feed.where(F.col("trade_date").isNotNull()).select(*group, "fetched_at", nan_to_null("close").alias("close"))
    delivered = bars.groupBy(*group, "fetched_at").agg(
        F.min("close").alias("low"), F.max("close").alias("high"), F.max(F.col("close").isNull()).alias("missing")
    )
    grouped = delivered.groupBy(*group).agg(
        F.count("fetched_at").alias("deliveries"),
        F.min("low").alias("_low"),
        F.max("high").alias("_high"),
        F.max("missing").alias("_missing"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by(F.when(~F.col("missing"), F.col("low")), "fetched_at").alias("first_close"),
        F.max_by("high", "fetched_at").alias("last_close"),
    )
    several = (F.col("_low") < F.col("_high")) | (F.col("_missing") & F.col("_low").isNotNull())
    return grouped.where((F.col("deliveries") >= 2) & several).select(
        *group, "deliveries", "first_fetched_at", "last_fetched_at", "first_close", "last_close"
    )


def unlisted_feed_symbols(bar_feed: DataFrame, constituents: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Feed symbols that are not universe members, with a hint of a mistyped entry."""
    per_symbol = (
        bar_feed.where(F.col("symbol") != benchmark)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    members = read_universe(constituents)
    typed = members.select(F.upper(F.trim("symbol")).alias("symbol")).distinct().withColumn("typed_variant", F.lit(True))
    return (
        per_symbol.join(members, "symbol", "left_anti")
        .join(typed, "symbol", "left")
        .select(
            "symbol",
            "rows",
            "first_date",
            "last_date",
            F.coalesce("typed_variant", F.lit(False)).alias("typed_variant"),
        )
    )
