"""Feature preparation for the classifier: candidate features, pruning of
mostly-missing columns, median imputation and the positional split.

Statistics are computed by aggregates over the whole panel; only one value
per column reaches the driver, where the kept-column list and the fill
values become literals of the next plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import stats
from tidemark.operators.splits import TRAIN, positional_split

# Columns of the panel that are keys or outcomes, never features.
NON_FEATURES = ("date", "symbol", "report_date", "label", "future_return")
# What a report and its line items are found by.
REPORT_KEY = ["symbol", "report_date"]
# A feature is pruned when this share of its values (or more) is missing.
MAX_MISSING = 0.8


def candidate_features(df: DataFrame, exclude: tuple[str, ...] = NON_FEATURES) -> list[str]:
    """Every column except keys and outcomes, in table order."""
    return [c for c in df.columns if c not in exclude]


def cells_by_report(rows: DataFrame, items: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and missing cells per feature, as :func:`stats.missing_cells`
    gives them for ``rows`` joined with the line items of their reports.

    All sessions of a report hold the same line items, so these are looked at
    once for each report and count as often as it has rows."""
    n, counts = stats.missing_cells(rows, candidate_features(rows))
    metrics = [c for c in items.columns if c not in REPORT_KEY]
    if metrics:
        used = rows.groupBy(*REPORT_KEY).agg(F.count("*").alias("_times")).join(items.dropDuplicates(REPORT_KEY), REPORT_KEY)
        filled = used.agg(*[F.sum(F.when(~stats.missing(items, c), F.col("_times"))).alias(f"n{i}") for i, c in enumerate(metrics)]).first()
        counts |= {c: n - (found or 0) for c, found in zip(metrics, filled)}
    return n, counts


@dataclass
class FeaturePlan:
    """What training learned about the features: ratios, kept columns and fills."""

    ratios: list[dict]
    features: list[str]
    medians: dict[str, float | None]
    filled: dict[str, int]


def plan_features(
    panel: DataFrame,
    fit_on: DataFrame | None = None,
    max_missing: float = MAX_MISSING,
    approximate: bool = False,
    cells: tuple[int, dict[str, int]] | None = None,
) -> FeaturePlan:
    """Missing ratios, kept columns and medians.

    With ``fit_on`` (for example the training rows only) ratios and medians
    come from those rows, so no test row leaks into the preparation; by
    default they come from the whole panel.  ``filled`` always counts the
    panel's missing cells.  ``cells``, the row count and missing cells of these
    rows when already at hand, saves counting them.
    """
    source = fit_on if fit_on is not None else panel
    cands = candidate_features(panel)
    cells = cells if cells is not None else stats.missing_cells(source, cands)
    ratios = stats.missing_ratio(source, cands, max_missing, cells=cells)
    kept = [r["feature"] for r in ratios if r["kept"]]
    medians = stats.approx_medians(source, kept) if approximate else stats.exact_medians(source, kept)
    # Kept columns are numeric, where a missing cell is exactly a cell the
    # imputation fills, so whole-panel counts double as fill counts.
    filled = {c: cells[1][c] for c in kept} if fit_on is None else stats.missing_counts(panel, kept)
    return FeaturePlan(ratios=ratios, features=kept, medians=medians, filled=filled)


def training_matrix(panel: DataFrame, plan: FeaturePlan, split: DataFrame | None = None) -> DataFrame:
    """``symbol, date, label, split`` and the kept features, cleaned and filled.

    ``split`` is the panel with a ``split`` column already attached (for
    example by :func:`positional_split`); by default the by-symbol split is
    used.
    """
    with_split = split if split is not None else positional_split(panel)
    filled = stats.impute(with_split, plan.medians)
    return filled.select("symbol", "date", "label", "split", *[F.col(f"`{c}`") for c in plan.features])


def train_rows(matrix: DataFrame) -> DataFrame:
    return matrix.where(F.col("split") == TRAIN)


def align_features(df: DataFrame, features: list[str], medians: dict[str, float | None]) -> DataFrame:
    """Shape a snapshot for scoring: each model feature present is cleaned
    and filled with ``medians`` (0 when that median is null); an absent
    feature is 0; other columns are dropped.  Training order is kept."""
    cols = []
    for c in features:
        if c in df.columns:
            m = medians.get(c)
            fill = F.lit(m if m is not None else 0.0).cast("double")
            cols.append(F.coalesce(stats.finite_or_null(F.col(f"`{c}`").cast("double")), fill).alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    return df.select("symbol", *cols)
