"""Jobs over company financials: statement cells to quarterly records,
the per-symbol financials files, and point-in-time fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import common
from tidemark.operators.asof import asof_join
from tidemark.sources import financial_files as ff
from tidemark.sources import statements as st
from tidemark.sources.bars import read_universe
from tidemark.sources.headers import with_headers
from tidemark.sources.storage import fresh_path, standing_path
from tidemark.sources.tables import Tables
from tidemark.sources.versions import VersionedTable, newest_refresh


def _financials(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.build_financials(t.statement_lines, t.profiles, read_universe(t.constituents))


def _metric_list(financials: DataFrame) -> list[str]:
    """Distinct resolved line-item names, sorted; bounded by the vendor's
    vocabulary, not by the number of rows."""
    return sorted(r["metric"] for r in financials.select("metric").distinct().collect())


def build_financials(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Combine each member's three statements into one record per quarter.

    Returns the long form.  The wide record (one column per line item,
    ``sector`` last) goes to a table partitioned by symbol that stands from
    run to run, one for each landed folder unless ``table`` names another.  A
    run adds a version with the symbols that it refreshed (see
    :func:`stored_financials`).  The long form is computed once and stored; the
    line items and the wide record come from it.
    """
    folder = fresh_path(spark, "financials")
    _financials(spark, root).write.parquet(folder)
    financials = spark.read.parquet(folder)
    wide = st.pivot_metrics(financials, _metric_list(financials))
    financials_store(spark, table or standing_path(spark, "financials", root)).add(wide)
    return financials


def financials_store(spark: SparkSession, table: str) -> VersionedTable:
    return VersionedTable(spark, table, partition_by="symbol", order_by=("report_date",))


def stored_financials(spark: SparkSession, table: str) -> DataFrame:
    """The wide records of all refreshes at ``table``, each symbol's from its newest one.

    Line items that a refresh did not know are null in its records."""
    return with_headers(newest_refresh(financials_store(spark, table).changes()).drop("version"))


def pivot_all_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol and quarter with every line item as a column."""
    financials = _financials(spark, root)
    return with_headers(st.pivot_metrics(financials, _metric_list(financials)))


def pivot_core_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol and quarter with the seven core line items."""
    return st.core_metrics(_financials(spark, root)).select(
        "symbol", "report_date", "sector", *st.CORE_METRICS
    )


def asof_statement_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily point-in-time core fundamentals from the statements for every price row."""
    prices = common.prices(spark, root).select("symbol", "date", "close")
    core = st.core_metrics(_financials(spark, root)).select("symbol", "report_date", "total_revenue", "net_income", "diluted_eps")
    return asof_join(prices, core)


def asof_known_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Daily fundamentals as they had been delivered by that day, so that later
    restatements never reach earlier prices."""
    prices = common.prices(spark, root).select("symbol", "date", "close")
    return asof_join(prices, st.known_income(Tables(spark, root).statement_lines), right_on="known_on").drop("known_on")


def statement_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Statement cells whose value the vendor restated between fetches."""
    return st.statement_revisions(Tables(spark, root).statement_lines)


def symbols_without_income(spark: SparkSession, root: str) -> DataFrame:
    """Members dropped from financials because no income statement arrived."""
    t = Tables(spark, root)
    return st.symbols_without_income(t.statement_lines, read_universe(t.constituents))


def read_financial_files(spark: SparkSession, root: str) -> DataFrame:
    """The per-symbol financials files in long form, cells bound by their own header."""
    return ff.read_financial_files(Tables(spark, root).financial_files)


def audit_financial_files(spark: SparkSession, root: str) -> DataFrame:
    """Per financials file: shape, header problems and date quality."""
    return ff.audit_financial_files(Tables(spark, root).financial_files)


def sparse_reports(spark: SparkSession, root: str) -> DataFrame:
    """Mostly empty quarterly reports, which hide fuller ones in an as-of join."""
    return ff.sparse_reports(Tables(spark, root).financial_files)


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every metric header across the files and how often it is filled."""
    return ff.metric_catalog(Tables(spark, root).financial_files)


def union_financials(spark: SparkSession, root: str) -> DataFrame:
    """Statement-built and file-read financials stacked by column name."""
    from_statements = _financials(spark, root).withColumn("source", F.lit("statements"))
    from_files = read_financial_files(spark, root).withColumn("source", F.lit("files"))
    return from_statements.unionByName(from_files)
