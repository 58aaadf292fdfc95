"""The labelled training panel: one row per symbol and session with its
point-in-time report, ten technical features, the forward return and the
outperformance label.

Plan shape (one lazy plan over every symbol at once):

* the feed is collapsed to one bar per ``(symbol, date)`` by an aggregate
  with a map-side phase;
* the benchmark's forward returns (one row per session, bounded by the
  calendar) are broadcast and joined by exact date before any shuffle;
* reports are stacked with prices for the as-of join, and every window
  (as-of carry, fills, lags, leads, rolling frames) shares one exchange by
  ``symbol`` and one sort by ``date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import outperform_label, ratio
from tidemark.operators.asof import asof_join
from tidemark.operators.series import (
    FEATURE_COLUMNS,
    HORIZON,
    add_technical_features,
    forward_fill,
    forward_return,
)
from tidemark.sources.bars import BENCHMARK_SYMBOL

DATASET_COLUMNS = [
    "symbol",
    "date",
    "close",
    "volume",
    "report_date",
    "sector",
    *FEATURE_COLUMNS,
    "future_return",
    "label",
]
# Columns that a panel may carry besides: what the label was drawn from.
OUTCOME_COLUMNS = ("bench_return", "known")


def candidate_prices(prices: DataFrame, symbols_with_file: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Price rows of the symbols that can be modelled: not the benchmark and
    with a financials file (a header-only file counts)."""
    return prices.where(F.col("symbol") != benchmark).join(symbols_with_file.select("symbol"), "symbol", "left_semi")


def benchmark_forward_returns(benchmark: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``date, close, bench_return`` on the benchmark's own calendar.

    The benchmark holds one row per session, so this single-key window
    covers a calendar-bounded table (thousands of rows) regardless of how
    many symbols the panel has.
    """
    w = Window.orderBy("date")
    return benchmark.select(
        "date",
        "close",
        (ratio(F.lead("close", horizon).over(w), F.col("close")) - 1).alias("bench_return"),
    )


def join_benchmark(prices: DataFrame, bench_returns: DataFrame) -> DataFrame:
    """Add the benchmark's forward return on exactly the same date (null when
    the benchmark lacks the date).  The benchmark side is bounded by the
    trading calendar, so it is broadcast and the prices are not shuffled."""
    return prices.join(F.broadcast(bench_returns.select("date", F.col("bench_return").alias("_bench_exact"))), "date", "left")


def add_labels(panel: DataFrame, horizon: int = HORIZON, unknown: str = "zero") -> DataFrame:
    """Add ``future_return``, the forward-filled ``bench_return``, ``label``
    and ``known``.  Expects ``_bench_exact`` from :func:`join_benchmark`."""
    return (
        panel.withColumn("future_return", forward_return("close", horizon))
        .withColumn("bench_return", forward_fill("_bench_exact"))
        .withColumn("label", outperform_label("future_return", "bench_return", unknown))
        .withColumn("known", F.col("future_return").isNotNull() & F.col("bench_return").isNotNull())
        .drop("_bench_exact")
    )


def build_panel(
    prices: DataFrame,
    reports: DataFrame,
    bench_returns: DataFrame,
    metrics: list[str],
    horizon: int = HORIZON,
    unknown: str = "zero",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The training panel over ``prices`` (already limited to candidates).

    ``reports`` holds one row per ``(symbol, report_date)`` with ``sector``
    and the ``metrics`` columns.  Columns: :data:`DATASET_COLUMNS`, then the
    metric columns, then any of ``bench_return`` and ``known`` named in
    ``extra``.
    """
    with_bench = join_benchmark(prices.select("symbol", "date", "close", "volume"), bench_returns)
    # Only the report's key and sector ride through the window; the wide
    # line items are attached at the end by an equi-join on the matched key.
    matched = asof_join(with_bench, reports.select("symbol", "report_date", "sector"))
    featured = add_technical_features(matched)
    labelled = add_labels(featured, horizon, unknown)
    metric_cols = [F.col(f"`{m}`") for m in metrics]
    if metrics:
        payload = reports.select("symbol", "report_date", *metric_cols)
        labelled = labelled.join(payload, ["symbol", "report_date"], "left")
    return labelled.select(*DATASET_COLUMNS, *metric_cols, *extra)


def known_outcomes(panel: DataFrame) -> DataFrame:
    """Rows whose outcome is known: both forward returns are non-null."""
    return panel.where(F.col("future_return").isNotNull() & F.col("bench_return").isNotNull())
