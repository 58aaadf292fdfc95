"""Small hand-worked cases for the operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tidemark.functions import outperform_label
from tidemark.operators import stats
from tidemark.operators.asof import asof_join
from tidemark.operators.series import forward_fill, forward_return, moving_average, rolling_std, trailing_return
from tidemark.operators.splits import chronological_split, ordered_split
from tidemark.plans.dataset import add_labels, join_benchmark
from tidemark.sources.financial_files import audit_financial_files, read_financial_files, wide_reports
from tidemark.sources.statements import known_income

INF = float("inf")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def close_to(actual, expected, tol=1e-6):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None, (actual, expected)
        elif math.isinf(e):
            assert a == e, (actual, expected)
        else:
            assert a is not None and abs(a - e) < tol, (actual, expected)


def test_windows_on_a_gappy_series(spark):
    closes = [10.0, 11.0, None, 12.0, 0.0, 6.0, 9.0]
    df = spark.createDataFrame([("A", day(i), c) for i, c in enumerate(closes)], "symbol string, date date, close double")
    df = df.withColumn("c", forward_fill("close"))
    df = df.withColumn("r1", trailing_return(F.col("c"), 1)).withColumn("r2", trailing_return(F.col("c"), 2))
    df = df.withColumn("ma2", moving_average("close", 2)).withColumn("vol2", rolling_std(F.col("r1"), 2))
    df = df.withColumn("fwd2", forward_return("close", 2))
    rows = df.orderBy("date").collect()
    close_to([r.r1 for r in rows], [None, 0.1, 0.0, 0.090909, -1.0, INF, 0.5])
    close_to([r.r2 for r in rows], [None, None, 0.1, 0.090909, -1.0, -0.5, INF])
    close_to([r.ma2 for r in rows], [None, 10.5, None, None, 6.0, 3.0, 7.5])
    close_to([r.vol2 for r in rows], [None, None, 0.070711, 0.064282, 0.771389, None, None])
    close_to([r.fwd2 for r in rows], [None, 0.090909, None, -0.5, INF, None, None])


def test_asof_takes_the_whole_latest_report(spark):
    prices = spark.createDataFrame([("A", day(i)) for i in range(1, 6)], "symbol string, date date")
    reports = spark.createDataFrame([("A", day(2), 2.0), ("A", day(4), None)], "symbol string, report_date date, value double")
    rows = asof_join(prices, reports).orderBy("date").collect()
    assert [r.value for r in rows] == [None, 2.0, 2.0, None, None]
    assert [r.report_date for r in rows] == [None, day(2), day(2), day(4), day(4)]


def test_asof_keeps_left_rows_and_ignores_undated_reports(spark):
    prices = spark.createDataFrame([("A", day(1)), ("A", day(1)), ("B", day(3))], "symbol string, date date")
    reports = spark.createDataFrame([("A", None, 1.0), ("B", day(3), 3.0)], "symbol string, report_date date, value double")
    rows = sorted(asof_join(prices, reports).collect(), key=lambda r: (r.symbol, r.date))
    assert [(r.symbol, r.value) for r in rows] == [("A", None), ("A", None), ("B", 3.0)]


def test_benchmark_alignment_is_by_exact_date_then_carried(spark):
    bench = spark.createDataFrame(
        [(day(1), 0.1), (day(2), 0.2), (day(4), 0.3), (day(5), None)], "date date, bench_return double"
    )
    stock = spark.createDataFrame(
        [("A", day(d), 1.0) for d in (1, 3, 4, 5, 6)] + [("B", day(d), 1.0) for d in (3, 4)],
        "symbol string, date date, close double",
    )
    rows = add_labels(join_benchmark(stock, bench), horizon=1).orderBy("symbol", "date").collect()
    close_to([r.bench_return for r in rows if r.symbol == "A"], [0.1, 0.1, 0.3, 0.3, 0.3])
    close_to([r.bench_return for r in rows if r.symbol == "B"], [None, 0.3])


def test_outperformance_label(spark):
    pairs = [(None, 0.0), (1.0, None), (1.0, 1.0), (2.0, 1.0), (INF, 1.0), (INF, INF)]
    df = spark.createDataFrame(pairs, "ret double, bench double")
    assert [r.label for r in df.select(outperform_label("ret", "bench").alias("label")).collect()] == [0, 0, 0, 1, 1, 0]
    nulls = [r.label for r in df.select(outperform_label("ret", "bench", unknown="null").alias("label")).collect()]
    assert nulls == [None, None, 0, 1, 1, 0]


def test_pruning_is_strict_and_median_averages_the_middle(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, "x"), (2.0, None, "y"), (3.0, None, None), (10.0, None, "z"), (None, None, "w")],
        "a double, b double, s string",
    )
    ratios = {r["feature"]: r for r in stats.missing_ratio(df, ["a", "b", "s"])}
    assert ratios["a"]["kept"] and not ratios["b"]["kept"] and not ratios["s"]["kept"]
    assert ratios["b"]["missing_ratio"] == pytest.approx(0.8)
    assert stats.exact_medians(df, ["a"]) == {"a": 2.5}
    filled = stats.impute(df, {"a": 2.5}).collect()
    assert [r.a for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_exact_median_matches_a_sort(spark):
    values = [float((i * 7919) % 1013) for i in range(4001)] + [INF, -INF, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    finite = sorted(v for v in values if math.isfinite(v))
    n = len(finite)
    expected = (finite[(n - 1) // 2] + finite[n // 2]) / 2
    assert stats.exact_medians(df, ["v"]) == {"v": expected}
    approx = stats.approx_medians(df, ["v"])["v"]
    rank = sum(1 for v in finite if v < approx)
    assert abs(rank - n / 2) <= 0.01 * n


# Made-up financials files: different headers, quoting and line ends.
FILES = [
    ("financials/A.csv", "symbol,report_date,x,y,sector\nA,2024-03-31,1,2,Tech\n"),
    ("financials/B.csv", '"symbol","report_date","y","x","z","sector"\r\n"B","2024-03-31","20","10","30",""'),
    ("financials/C.D.csv", "symbol,report_date,x,sector\n"),
    ("financials/E.csv", "symbol,report_date,x,sector\nE,not a date,5,\nE,2024-06-30,abc,Energy\n\n"),
]


def test_cells_bind_to_their_own_header(spark):
    files = spark.createDataFrame([(p, b, dt.datetime(2024, 1, 1)) for p, b in FILES], "path string, body string, modified_at timestamp")
    long = {(r.symbol, r.metric): (r.value, r.sector, r.report_date) for r in read_financial_files(files).collect()}
    assert long[("A", "x")] == (1.0, "Tech", dt.date(2024, 3, 31))
    assert long[("A", "y")][0] == 2.0
    assert long[("B", "x")] == (10.0, None, dt.date(2024, 3, 31))
    assert long[("B", "y")][0] == 20.0 and long[("B", "z")][0] == 30.0
    assert ("C.D", "x") not in long
    assert long[("E", "x")] == (None, "Energy", dt.date(2024, 6, 30))
    wide = {r.symbol: r for r in wide_reports(files, ["x", "y", "z"]).collect()}
    assert (wide["A"].x, wide["A"].y, wide["A"].z) == (1.0, 2.0, None)
    assert (wide["B"].x, wide["B"].y, wide["B"].z) == (10.0, 20.0, 30.0)
    audit = {r.symbol: r for r in audit_financial_files(files).collect()}
    assert audit["C.D"].data_rows == 0 and audit["C.D"].filled_share is None
    assert audit["E"].bad_dates == 1 and audit["E"].data_rows == 2 and audit["E"].ascending


def test_positional_splits(spark):
    rows = [("A", day(d)) for d in range(1, 7)] + [("B", day(d)) for d in range(1, 5)]
    df = spark.createDataFrame(rows, "symbol string, date date")
    by_symbol = {(r.symbol, r.date.day - 1) for r in ordered_split(df).where("split = 'test'").collect()}
    assert by_symbol == {("B", 3), ("B", 4)}
    by_date = {(r.symbol, r.date.day - 1) for r in chronological_split(df).where("split = 'test'").collect()}
    assert by_date == {("A", 5), ("A", 6)}


def test_split_matches_a_global_row_number(spark):
    rows = [(f"S{i % 7}", day(i // 7 + (i % 3))) for i in range(200)]
    df = spark.createDataFrame(rows, "symbol string, date date").distinct().repartition(4)
    pdf = df.toPandas()
    for order in (["symbol", "date"], ["date", "symbol"]):
        ordered = pdf.sort_values(order).reset_index(drop=True)
        cut = int(len(ordered) * 0.8)
        expected = {(r.symbol, r.date) for r in ordered.iloc[:cut].itertuples()}
        split = ordered_split(df) if order[0] == "symbol" else chronological_split(df)
        got = {(r.symbol, r.date) for r in split.where("split = 'train'").collect()}
        assert got == expected


def test_exact_median_recovers_when_every_bracket_misses(spark, monkeypatch):
    # A stand-in sketch that always brackets the smallest value, so the
    # middle ranks lie outside of every bracket.
    monkeypatch.setattr(stats, "MAX_COLLECTED", 980)
    monkeypatch.setattr(stats.F, "percentile_approx", lambda col, levels, accuracy: F.array(*[F.min(col)] * len(levels)))
    values = [float((i * 31) % 97) for i in range(1001)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    ordered = sorted(values)
    assert stats.exact_medians(df, ["v"]) == {"v": ordered[500]}


def test_exact_median_of_ties_collects_few_values(spark, monkeypatch):
    monkeypatch.setattr(stats, "MAX_COLLECTED", 50)
    collected = []
    collect_list = stats.F.collect_list
    monkeypatch.setattr(stats.F, "collect_list", lambda c: collected.append(c) or collect_list(c))
    rows = [(5.0 if i % 10 < 6 else float(i), float(i), 1.0 if i < 2000 else 2.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "tied double, spread double, halves double").repartition(4)
    medians = stats.exact_medians(df, ["tied", "halves"])
    assert medians == {"tied": 5.0, "halves": 1.5} and not collected
    assert stats.exact_medians(df, ["spread"]) == {"spread": 1999.5}


def test_restatements_change_only_later_days(spark):
    old, new = day(0), day(90)
    fetched = lambda n, hour=12: dt.datetime.combine(day(n), dt.time(hour), dt.timezone.utc)
    lines = [
        ("A", "income", old, "Net Income", 1.0, fetched(10)),
        ("A", "income", old, "Total Revenue", 5.0, fetched(10)),
        ("A", "income", old, "Net Income", 2.0, fetched(20)),
        ("A", "income", new, "Net Income", 3.0, fetched(100)),
        ("A", "income", old, "Net Income", 9.0, fetched(110)),  # the older report no longer counts
        ("A", "income", new, "Net Income", None, fetched(120, 1)),  # withdrawn
        ("A", "income", new, "Diluted EPS", 0.5, fetched(120, 2)),
        ("A", "cash_flow", day(200), "Net Income", 7.0, fetched(5)),
    ]
    df = spark.createDataFrame(lines, "symbol string, statement string, report_date date, metric string, value double, fetched_at timestamp")
    rows = [tuple(r)[1:] for r in known_income(df).orderBy("known_on").collect()]
    assert rows == [
        (day(10), old, day(10), 5.0, 1.0, None),
        (day(20), old, day(10), 5.0, 2.0, None),
        (day(100), new, day(100), None, 3.0, None),
        (day(120), new, day(100), None, None, 0.5),
    ]
    # What was known on a day is the same without the rows that came later.
    earlier = known_income(df.where(F.col("fetched_at") < F.lit(fetched(100)))).orderBy("known_on").collect()
    assert [tuple(r)[1:] for r in earlier] == rows[:2]


@pytest.mark.parametrize("values", [[float(i) for i in range(1000)], [1.0] * 500 + [2.0] * 500, [float(i * i % 97) for i in range(999)], [0.0] * 499 + [1.0, 5.0] + [9.0] * 499])
def test_both_middle_values_come_from_one_sketch(spark, monkeypatch, values):
    monkeypatch.setattr(stats, "MAX_COLLECTED", 10)
    drawn = []
    sketch = F.percentile_approx
    monkeypatch.setattr(stats.F, "percentile_approx", lambda *args: drawn.append(args) or sketch(*args))
    df = spark.createDataFrame([(v,) for v in [*values, float("inf"), float("nan"), None]], "a double").repartition(3)
    assert stats.exact_medians(df, ["a"]) == {"a": statistics.median(values)}
    assert len(drawn) <= 1
