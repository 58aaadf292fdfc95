"""Shared inputs of the jobs: every job reads the landed tables under a table
root and derives the clean price, benchmark and report tables from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import symbol_from_path
from tidemark.plans.dataset import DATASET_COLUMNS, OUTCOME_COLUMNS, benchmark_forward_returns, build_panel, candidate_prices
from tidemark.sources.bars import BENCHMARK_SYMBOL, HISTORY_START, read_universe, refresh_benchmark, refresh_prices
from tidemark.sources.financial_files import file_symbols, header_vocabulary, wide_reports
from tidemark.sources.headers import column_names
from tidemark.sources.tables import Tables


def prices(spark: SparkSession, root: str, keep_version: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return refresh_prices(t.bar_feed, read_universe(t.constituents), keep_version=keep_version)


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return refresh_benchmark(Tables(spark, root).bar_feed)


@dataclass
class PanelInputs:
    """Candidate prices, their files' wide reports and the benchmark returns."""

    prices: DataFrame
    reports: DataFrame
    bench_returns: DataFrame
    metrics: list[str]
    files: DataFrame
    has_candidates: bool


def included_files(bar_feed: DataFrame, constituents: DataFrame, financial_files: DataFrame) -> DataFrame:
    """Files of symbols that will have panel rows: universe members other
    than the benchmark with at least one dated bar since the history start.

    Reads only the symbol and date columns of the feed; the distinct symbol
    list is pre-aggregated per task before the shuffle.
    """
    traded = (
        bar_feed.where(
            F.col("trade_date").isNotNull()
            & (F.col("trade_date") >= F.lit(HISTORY_START).cast("date"))
            & (F.col("symbol") != BENCHMARK_SYMBOL)
        )
        .select("symbol")
        .distinct()
        .join(read_universe(constituents), "symbol", "left_semi")
    )
    return financial_files.withColumn("symbol", symbol_from_path("path")).join(traded, "symbol", "left_semi").drop("symbol")


def panel_inputs(spark: SparkSession, root: str, bar_feed: DataFrame | None = None) -> PanelInputs:
    """Inputs of the panel; ``bar_feed`` replaces the landed feed, for
    example with only the deliveries fetched before some instant."""
    t = Tables(spark, root)
    feed = bar_feed if bar_feed is not None else t.bar_feed
    files = included_files(feed, t.constituents, t.financial_files)
    headers, any_file = header_vocabulary(files)
    names = column_names(headers, taken=(*DATASET_COLUMNS, *OUTCOME_COLUMNS))
    # Only the column set depends on which files are included; a report of a
    # symbol without prices never matches a price row, so the reports are
    # read from every file and the feed is not scanned again for them.
    return PanelInputs(
        prices=candidate_prices(refresh_prices(feed, read_universe(t.constituents)), file_symbols(t.financial_files)),
        reports=wide_reports(t.financial_files, headers, names),
        bench_returns=benchmark_forward_returns(refresh_benchmark(feed)),
        metrics=list(names.values()),
        files=files,
        has_candidates=any_file,
    )


def panel(
    spark: SparkSession,
    root: str,
    extra: tuple[str, ...] = (),
    unknown: str = "zero",
    bar_feed: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """The training panel (lazy) and its metric column names."""
    df, inputs = panel_with_inputs(spark, root, extra, unknown, bar_feed)
    return df, inputs.metrics


def panel_with_inputs(
    spark: SparkSession,
    root: str,
    extra: tuple[str, ...] = (),
    unknown: str = "zero",
    bar_feed: DataFrame | None = None,
) -> tuple[DataFrame, PanelInputs]:
    """The training panel (lazy) and the inputs it was built from."""
    inputs = panel_inputs(spark, root, bar_feed)
    df = build_panel(inputs.prices, inputs.reports, inputs.bench_returns, inputs.metrics, unknown=unknown, extra=extra)
    return df, inputs
