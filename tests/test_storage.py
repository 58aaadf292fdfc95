"""Sinks and stored tables: partition replacement, versions, round trips,
column names and incremental refresh."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_frames_match, duckdb_frame, table_root
from tidemark.jobs import financials, prices, training
from tidemark.jobs.panel_sql import PRICE_TABLE_VERSIONS_SQL
from tidemark.operators import series
from tidemark.sources import bars
from tidemark.sources.storage import materialized, read_partitioned, write_by_symbol


def fresh(prefix: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix)


def test_rewrite_replaces_only_written_symbols(spark):
    path = fresh("prices")
    first = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0), ("B", dt.date(2024, 1, 1), 2.0)], "symbol string, date date, close double")
    write_by_symbol(first, path)
    write_by_symbol(spark.createDataFrame([("B", dt.date(2024, 1, 2), 3.0)], "symbol string, date date, close double"), path)
    rows = sorted((r.symbol, r.date.day, r.close) for r in spark.read.parquet(path).collect())
    assert rows == [("A", 1, 1.0), ("B", 2, 3.0)]


PRICES = "symbol string, date date, fetched_at timestamp, close double, volume long"


def price(symbol, day, fetched, close=1.0, volume=1):
    return symbol, dt.date(2024, 1, day), dt.datetime(2024, 2, fetched), close, volume


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_versions_equal_refreshes_of_each_day(spark, scale):
    root = table_root(scale)
    found = prices.price_table_versions(spark, root)
    assert_frames_match(found, duckdb_frame(root, PRICE_TABLE_VERSIONS_SQL), key=["refreshed_on"])


def test_price_versions_count_what_is_revised_and_taken_back(spark):
    changes = [("A", 1, 1, 1.0), ("A", 1, 2, 2.0), ("A", 1, 4, 1.0), ("A", 2, 2, None), ("A", 2, 3, None), ("B", 1, 3, 5.0), ("B", 1, 4, 6.0)]
    table = spark.createDataFrame([(s, dt.date(2024, 1, d), v, c, 7) for s, d, v, c in changes], "symbol string, date date, version long, close double, volume long")
    found = sorted(tuple(r) for r in prices.version_changes(table).collect())
    # version, symbols, rows, inserted, updated, revised later
    assert found == [(1, 1, 1, 1, 0, 0), (2, 1, 2, 1, 1, 1), (3, 2, 3, 1, 0, 2), (4, 2, 3, 0, 2, 0)]


def test_empty_and_missing_tables_read_as_empty(spark):
    table = fresh("store")
    empty = spark.createDataFrame([], "symbol string, date date, close double")
    assert read_partitioned(spark, table, schema=empty.schema).count() == 0
    write_by_symbol(empty, table)
    assert read_partitioned(spark, table, schema=empty.schema).count() == 0


def test_price_refresh_keeps_symbols_it_has_no_bars_for(spark):
    table = fresh("prices")
    feed = "symbol string, trade_date date, close double, volume long, fetched_at timestamp"
    results = []
    for symbols in ("AB", "B"):
        root = fresh("landed")
        rows = [(s, dt.date(2024, 1, 2), float(len(symbols)), 5, dt.datetime(2024, 2, 1)) for s in symbols]
        spark.createDataFrame(rows, feed).write.parquet(f"{root}/bar_feed.parquet")
        spark.createDataFrame([("A",), ("B",)], "symbol string").write.parquet(f"{root}/constituents.parquet")
        results.append(prices.price_table(spark, root, table))
    # A run returns what it refreshed, and its result outlives the next one.
    assert [sorted((r.symbol, r.close) for r in rows.collect()) for rows in results] == [[("A", 2.0), ("B", 2.0)], [("B", 1.0)]]
    assert sorted((r.symbol, r.close) for r in prices.stored_prices(spark, table).collect()) == [("A", 2.0), ("B", 1.0)]
    assert sorted((r.symbol, r.close) for r in prices.stored_prices(spark, table, 1).collect()) == [("A", 2.0), ("B", 2.0)]


LINES = "symbol string, statement string, report_date date, metric string, value double, fetched_at timestamp"


def test_line_items_that_differ_in_case_stay_apart(spark):
    root, table = fresh("landed"), fresh("financials")
    names = ["Net Income", "NET INCOME", "net income", "Sector", "Net Income (2)"]
    cells = [("A", "income", dt.date(2024, 3, 31), name, float(i), dt.datetime(2024, 5, 1)) for i, name in enumerate(names)]
    spark.createDataFrame(cells, LINES).write.parquet(f"{root}/statement_lines.parquet")
    spark.createDataFrame([("A",)], "symbol string").write.parquet(f"{root}/constituents.parquet")
    profile = ("A", dt.datetime(2024, 5, 1), "Energy", None, None, None, None)
    columns = "symbol string, fetched_at timestamp, sector string, industry string, currency string, employees long, summary string"
    spark.createDataFrame([profile], columns).write.parquet(f"{root}/profiles.parquet")
    assert {(r.metric, r.value) for r in financials.build_financials(spark, root, table).collect()} == {(n, float(i)) for i, n in enumerate(names)}
    for wide in (financials.stored_financials(spark, table), financials.pivot_all_metrics(spark, root)):
        assert dict(zip(wide.columns, wide.first())) == {"symbol": "A", "report_date": dt.date(2024, 3, 31), "sector": "Energy"} | {n: float(i) for i, n in enumerate(names)}


def test_stored_panels_depend_on_the_settings(spark, small_root, monkeypatch):
    key = training.panel_key(spark, small_root)
    assert training.panel_key(spark, small_root) == key
    monkeypatch.setattr(series, "HORIZON", 63)
    assert training.panel_key(spark, small_root) != key


def test_materialized_reuses_a_completed_copy(spark):
    calls = []

    def write(path):
        calls.append(path)
        spark.range(3).write.parquet(path)

    key = os.path.basename(fresh("key"))
    first = materialized(spark, "probe", key, write)
    second = materialized(spark, "probe", key, write)
    assert first == second and len(calls) == 1


def test_table_root_holds_the_landed_tables():
    assert os.path.exists(os.path.join(table_root("sf0.001"), "bar_feed.parquet"))


def test_revisions_are_combined_before_the_shuffle(spark):
    at = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    day, nan = dt.date(2025, 12, 31), float("nan")
    # Bars made up for the test.
    closes = {"SAME": [1.0, 1.0, 1.0], "BACK": [1.0, 2.0, 1.0], "GONE": [1.0, None, nan], "NONE": [None, nan, None], "CAME": [nan, 3.0, 3.0]}
    feed = spark.createDataFrame(
        [(s, day, c, t) for s, found in closes.items() for c, t in zip(found, at)] + [("ONCE", day, 1.0, at[0]), ("ONCE", day, 2.0, at[0])],
        "symbol string, trade_date date, close double, fetched_at timestamp",
    )
    found = bars.bar_revisions(feed)
    assert {r.symbol: (r.deliveries, r.first_close, r.last_close) for r in found.collect()} == {"BACK": (3, 1.0, 1.0), "GONE": (3, 1.0, None), "CAME": (3, None, 3.0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Expand" not in plan


def test_stored_panel_holds_line_items_once_for_each_report(spark, medium_root):
    rows, items = training.stored_parts(spark, medium_root)
    stored = training.stored_panel(spark, medium_root)
    metrics = [c for c in items.columns if c not in ("symbol", "report_date")]
    assert metrics and not set(metrics) & set(rows.columns)
    assert items.count() == items.select("symbol", "report_date").distinct().count() < rows.count() == stored.count()
    narrow, wide = (stored.select(*columns)._jdf.queryExecution().optimizedPlan().toString() for columns in (["symbol", "date"], ["symbol", f"`{metrics[0]}`"]))
    assert "Join" in wide and "Join" not in narrow
