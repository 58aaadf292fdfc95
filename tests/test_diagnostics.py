"""Drift, rank correlations and calibration against pandas."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tidemark.jobs import diagnostics, training
from tidemark.operators import stats

INF, NAN = float("inf"), float("nan")


@pytest.fixture(scope="module")
def panel():
    """Made-up rows with ties, infinities, gaps, constant days and days with one symbol."""
    rnd = random.Random(9)
    rows = []
    for d in range(60):
        for s in range(1 if d == 7 else 12):
            a = rnd.choice([None, NAN, INF, -INF, 1.0, 2.0, 3.0, rnd.random()])
            b = 5.0 if d % 9 == 0 else float(rnd.randint(-3, 3))
            target = rnd.choice([INF, -INF, 0.0, 0.1, rnd.random()])
            rows.append((f"S{s}", dt.date(2021 + d // 25, 1, 1) + dt.timedelta(d), a, b, None, target))
    return pd.DataFrame(rows, columns=["symbol", "date", "a b", "b.c", "empty", "future_return"])


SCHEMA = "symbol string, date date, `a b` double, `b.c` double, empty double, future_return double"
FEATURES = ["a b", "b.c", "empty"]


def plain_correlations(panel: pd.DataFrame, feature: str) -> list[float]:
    found = []
    for _, day in panel.groupby("date"):
        day = day[np.isfinite(day[feature].astype(float))]
        x, y = day[feature].rank(), day["future_return"].rank()
        if x.nunique() > 1 and y.nunique() > 1:
            found.append(np.corrcoef(x, y)[0, 1])
    return found


def test_rank_correlations_equal_pandas(spark, panel):
    table = spark.createDataFrame(list(panel.astype(object).where(panel.notna() | (panel != panel), None).itertuples(index=False, name=None)), SCHEMA)
    rows = {r.feature: r for r in diagnostics.daily_rank_correlation(table, FEATURES).collect()}
    for feature in FEATURES[:2]:
        rhos, row = plain_correlations(panel, feature), rows[feature]
        assert row.dates == len(rhos) > 40
        assert (row.mean_correlation, row.std_correlation) == (pytest.approx(np.mean(rhos)), pytest.approx(np.std(rhos, ddof=1)))
    assert tuple(rows["empty"]) == ("empty", 0, None, None)
    # A strictly increasing change of the feature changes nothing.
    grown = table.selectExpr("symbol", "date", "exp(`b.c`) as `b.c`", "future_return")
    assert tuple(diagnostics.daily_rank_correlation(grown, ["b.c"]).first()) == tuple(rows["b.c"])


@pytest.mark.parametrize("accuracy", [stats.ACCURACY, 40])
def test_drift_equals_a_sort(spark, panel, monkeypatch, accuracy):
    monkeypatch.setattr(stats, "ACCURACY", accuracy)
    table = spark.createDataFrame(list(panel.astype(object).itertuples(index=False, name=None)), SCHEMA)
    rows = diagnostics.drift(table, FEATURES).collect()
    assert len(rows) == 3 * 3
    for row in rows:
        year = panel[[d.year == row.year for d in panel["date"]]]
        values = [v for v in year[row.feature].astype(float) if np.isfinite(v)]
        assert row.rows == len(year) and row.missing_share == pytest.approx(1 - len(values) / len(year))
        assert row.median == (pytest.approx(np.median(values)) if values else None)


def test_grouped_medians_of_many_values(spark):
    rnd = np.random.default_rng(3)
    drawn = pd.DataFrame({"g": rnd.integers(0, 3, 60_000), "value": np.round(rnd.normal(size=60_000), 3)})
    drawn.loc[drawn["g"] == 1, "value"] = 7.0
    found = stats.grouped_medians(spark.createDataFrame(drawn), ["g"]).collect()
    assert {r.g: (r.n, r.median) for r in found} == {g: (len(v), v.median()) for g, v in drawn.groupby("g")["value"]}


def test_drift_of_the_panel_adds_up_to_its_missing_ratios(spark, small_root):
    rows = diagnostics.feature_drift(spark, small_root).toPandas()
    ratios = {r.feature: r.missing_ratio for r in training.feature_missing_ratio(spark, small_root).collect() if r.numeric}
    assert set(rows["feature"]) == set(ratios)
    for feature, own in rows.groupby("feature"):
        assert np.average(own["missing_share"], weights=own["rows"]) == pytest.approx(ratios[feature])


def test_panel_features_are_ranked_by_day(spark, small_root):
    rows = diagnostics.feature_rank_correlation(spark, small_root).collect()
    panel = diagnostics.known_outcomes(training.stored_panel(spark, small_root, with_outcome=True)).toPandas()
    assert len(rows) >= 10
    for row in rows[:12]:
        rhos = plain_correlations(panel, row.feature)
        assert row.dates == len(rhos)
        assert row.mean_correlation == (pytest.approx(np.mean(rhos), abs=1e-9) if rhos else None)


def test_probabilities_fall_into_the_right_bins(spark):
    bounds = [b / 10 for b in range(11)]
    scores = [0.0, *bounds, *[np.nextafter(b, 0) for b in bounds[1:]]]
    rows = diagnostics.calibration(spark.createDataFrame([(float(p), i % 2) for i, p in enumerate(scores)], "probability double, label int")).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    for row in rows:
        own = [(p, i % 2) for i, p in enumerate(scores) if (row.bin - 1) / 10 <= p < row.bin / 10 or (row.bin == 10 and p == 1)]
        assert (row.rows, row.winners) == (len(own), sum(w for _, w in own))
        assert row.mean_probability == pytest.approx(np.mean([p for p, _ in own])) and row.win_rate == row.winners / row.rows
    empty = diagnostics.calibration(spark.createDataFrame([(0.05, 1)], "probability double, label int")).where("bin = 4").first()
    assert tuple(empty) == (4, 0, None, 0, None)
