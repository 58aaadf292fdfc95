"""Quarterly vendor statements, one cell per row, to financials records.

The statement lines are shuffled once by ``symbol``; every later step (the
latest cell per key, the per-company name resolution, the quarter grid and
the sector lookup) is keyed by symbol first, so Spark plans them inside
that one partitioning instead of shuffling again.  One company's cells
(a few thousand) bound every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.headers import column_names, named
from tidemark.sources.profiles import latest_profiles
from tidemark.sources.storage import latest_by_key

CELL_KEYS = ["symbol", "statement", "report_date", "metric"]

# Suffixes given to a line item that the company already reports in an
# earlier statement (income first, then balance sheet, then cash flow).
BALANCE_SUFFIX = "_bal"
CASH_FLOW_SUFFIX = "_cf"

# Core line items: output column and the exact metric name it is read from.
CORE_METRICS = {
    "total_revenue": "Total Revenue",
    "net_income": "Net Income",
    "diluted_eps": "Diluted EPS",
    "total_assets": "Total Assets",
    "stockholders_equity": "Stockholders Equity",
    "total_liabilities": "Total Liabilities Net Minority Interest",
    "free_cash_flow": "Free Cash Flow",
}


# Line items whose values are followed through restatements.
FOLLOWED_METRICS = ("total_revenue", "net_income", "diluted_eps")


def known_income(statement_lines: DataFrame) -> DataFrame:
    """What the delivered income statements said of each company's newest report,
    day by day: a row for each symbol and UTC day ``known_on`` that changed it.

    ``report_date`` is the greatest one delivered by then, and ``known_since``
    the day on which it first came.  Each line item holds the value of its latest
    fetch by that day, null if that was null or none came; older reports never
    fill in.  Of different values fetched at the same instant the greatest counts.
    """
    known_on = F.date_from_unix_date(F.expr("cast(floor(unix_seconds(fetched_at) / 86400) as int)"))
    cells = {c: F.max(F.when(F.col("metric") == CORE_METRICS[c], F.struct("fetched_at", "value"))).alias(c) for c in FOLLOWED_METRICS}
    income = statement_lines.where((F.col("statement") == "income") & F.col("report_date").isNotNull())
    daily = income.groupBy("symbol", "report_date", known_on.alias("known_on")).agg(*cells.values())
    so_far = Window.partitionBy("symbol", "report_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without a frame of rows, all reports of the same day count.
    by_day = Window.partitionBy("symbol").orderBy("known_on")
    carried = daily.select(
        "symbol",
        "known_on",
        "report_date",
        F.min("known_on").over(so_far).alias("known_since"),
        *[F.last(c, ignorenulls=True).over(so_far)["value"].alias(c) for c in FOLLOWED_METRICS],
        F.max("report_date").over(by_day).alias("newest"),
    )
    return carried.where("report_date = newest").drop("newest")


def latest_cells(statement_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Universe members' cells, the latest fetch per cell (a null value included).

    Repeated fetches collapse within each task before rows are shuffled."""
    lines = statement_lines.join(universe.select("symbol"), "symbol", "left_semi")
    return latest_by_key(lines, CELL_KEYS, "fetched_at", ["value"])


def resolve_names(cells: DataFrame) -> DataFrame:
    """Drop companies without an income cell and give clashing line items a
    per-company suffix: a balance-sheet item also in income gets ``_bal``; a
    cash-flow item also in income or the balance sheet gets ``_cf``."""
    by_item = Window.partitionBy("symbol", "metric")
    by_company = Window.partitionBy("symbol")
    in_income = F.max((F.col("statement") == "income").cast("int")).over(by_item) == 1
    in_balance = F.max((F.col("statement") == "balance_sheet").cast("int")).over(by_item) == 1
    has_income = F.max((F.col("statement") == "income").cast("int")).over(by_company) == 1
    name = (
        F.when((F.col("statement") == "balance_sheet") & in_income, F.concat("metric", F.lit(BALANCE_SUFFIX)))
        .when((F.col("statement") == "cash_flow") & (in_income | in_balance), F.concat("metric", F.lit(CASH_FLOW_SUFFIX)))
        .otherwise(F.col("metric"))
    )
    return (
        cells.withColumn("_has_income", has_income)
        .where("_has_income")
        .select("symbol", "report_date", name.alias("metric"), "value")
    )


def quarter_grid(named: DataFrame) -> DataFrame:
    """Every quarter of a company times every line item it reports, with the
    cell's value or null.  The grid is one company's wide record in long
    form, so its size is that company's dates times its line items."""
    per_item = named.groupBy("symbol", "metric").agg(
        F.collect_list(F.struct("report_date", "value")).alias("_cells")
    )
    per_company = named.groupBy("symbol").agg(F.array_sort(F.collect_set("report_date")).alias("_dates"))
    grid = per_item.join(per_company, "symbol").select(
        "symbol", "metric", "_cells", F.explode("_dates").alias("report_date")
    )
    found = F.filter("_cells", lambda c: c["report_date"] == F.col("report_date"))
    return grid.select(
        "symbol",
        "report_date",
        "metric",
        F.try_element_at(found, F.lit(1))["value"].alias("value"),
    )


def build_financials(statement_lines: DataFrame, profiles: DataFrame, universe: DataFrame) -> DataFrame:
    """Long financials: ``symbol, report_date, metric, value, sector`` per
    company, quarter and resolved line item, with the latest profile's sector."""
    grid = quarter_grid(resolve_names(latest_cells(statement_lines, universe)))
    sectors = latest_profiles(profiles).select("symbol", "sector")
    return grid.join(sectors, "symbol", "left").select("symbol", "report_date", "metric", "value", "sector")


def pivot_metrics(financials: DataFrame, metrics: list[str]) -> DataFrame:
    """One wide record per ``(symbol, report_date)``: a column per line item in
    ``metrics``, ``sector`` last.

    Line items that differ only in case get columns of their own (see
    :mod:`tidemark.sources.headers`)."""
    names = column_names(metrics, taken=("symbol", "report_date", "sector"))
    column = F.col("metric")
    for metric, name in names.items():
        if name != metric:
            column = F.when(F.col("metric") == metric, name).otherwise(column)
    wide = (
        financials.withColumn("metric", column)
        .groupBy("symbol", "report_date", "sector")
        .pivot("metric", list(names.values()))
        .agg(F.first("value"))
    )
    return wide.select("symbol", "report_date", *[named(F.col(f"`{n}`"), n, m) for m, n in names.items()], "sector")


def core_metrics(financials: DataFrame) -> DataFrame:
    """One row per ``(symbol, report_date)`` with the seven core line items."""
    picks = [F.max(F.when(F.col("metric") == name, F.col("value"))).alias(col) for col, name in CORE_METRICS.items()]
    return financials.groupBy("symbol", "report_date").agg(F.first("sector").alias("sector"), *picks)


def statement_revisions(statement_lines: DataFrame) -> DataFrame:
    """Cells whose non-null value differs between fetches."""
    keyed = statement_lines.withColumn("_order", F.unix_micros("fetched_at"))
    grouped = keyed.groupBy(*CELL_KEYS).agg(
        F.countDistinct("fetched_at").alias("fetches"),
        F.countDistinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", "_order").alias("last_value"),
    )
    return grouped.where(F.col("distinct_values") >= 2)


def symbols_without_income(statement_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Members with statement cells but no income statement."""
    members = statement_lines.join(universe.select("symbol"), "symbol", "left_semi")
    per_symbol = members.groupBy("symbol").agg(
        F.array_sort(F.collect_set("statement")).alias("statements"),
        F.count(F.lit(1)).alias("cells"),
    )
    return per_symbol.where(~F.array_contains("statements", "income"))
