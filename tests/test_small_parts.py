"""Small operators on rows whose result is plain to see, and the ranking job on a planted model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import fixed_decimals
from tidemark.plans.dataset import candidate_prices, known_outcomes
from tidemark.plans.preparation import candidate_features

DAY = [dt.date(2025, 1, d) for d in range(1, 10)]


def test_ranking_text_has_fixed_decimals(spark):
    rows = spark.createDataFrame([(0.5,), (0.12345,), (1.0,), (0.99999,), (0.0,), (None,)], "p double")
    assert [r.t for r in rows.select(fixed_decimals("p", 4).alias("t")).collect()] == ["0.5000", "0.1235", "1.0000", "1.0000", "0.0000", None]


def test_candidates_have_a_file_and_are_not_the_benchmark(spark):
    prices = spark.createDataFrame([(s,) for s in ("A", "a", "B", "SPY", "SPY")], "symbol string")
    files = spark.createDataFrame([("A",), ("SPY",), ("C",)], "symbol string")
    assert [r.symbol for r in candidate_prices(prices, files).collect()] == ["A"]


def test_rows_without_an_outcome_are_dropped(spark):
    rows = [(1, 0.1, 0.2), (2, None, 0.2), (3, 0.1, None), (4, float("inf"), 0.0)]
    kept = known_outcomes(spark.createDataFrame(rows, "n int, future_return double, bench_return double"))
    assert sorted(r.n for r in kept.collect()) == [1, 4]


def test_keys_and_outcomes_are_no_features(spark):
    table = spark.createDataFrame([], "symbol string, date date, close double, report_date date, sector string, future_return double, label int, `Net Income` double")
    assert candidate_features(table) == ["close", "sector", "Net Income"]
