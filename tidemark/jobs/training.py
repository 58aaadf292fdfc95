"""Jobs that prepare features, split the panel, and train, evaluate, score
and persist the outperformance classifier.

The panel, its feature plans and each fitted model are stored once per
input fingerprint (see
:func:`tidemark.sources.storage.materialized`): the training jobs read the
stored panel instead of rebuilding it, which also cuts the long lineage
from the raw feed, and every job that needs "the trained model" loads the
same saved model instead of fitting again.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import common
from tidemark.ml import classifier as clf
from tidemark.operators import series, stats
from tidemark.operators.splits import TRAIN, chronological_split, ordered_split
from tidemark.plans import preparation
from tidemark.plans.dataset import DATASET_COLUMNS, OUTCOME_COLUMNS, build_panel
from tidemark.plans.preparation import REPORT_KEY, FeaturePlan, cells_by_report, plan_features, train_rows, training_matrix
from tidemark.sources import bars
from tidemark.sources.storage import fresh_path, input_fingerprint, materialized, stored_version, write_and_release
from tidemark.sources.tables import table_path

PANEL_INPUTS = ("bar_feed", "constituents", "financial_files")


# Raised whenever the stored panel, plan or model would come out differently.
FORMAT = 5


def panel_key(spark: SparkSession, root: str) -> str:
    """What a stored panel and its feature plan depend on: the input files,
    the settings that shape them, and the format's version."""
    settings = (FORMAT, series.HORIZON, series.LOOKBACKS, series.VOLATILITY_ROWS, preparation.MAX_MISSING, bars.HISTORY_START)
    digest = hashlib.sha1(repr(settings).encode()).hexdigest()[:8]
    return f"{input_fingerprint(spark, [table_path(root, t) for t in PANEL_INPUTS])}-{digest}"


def panel_store(spark: SparkSession, root: str, inputs: common.PanelInputs | None = None) -> str:
    """Where the panel of these inputs is stored, building it on first use.

    ``rows`` holds the dataset columns, the aligned benchmark return and the
    known-outcome flag; an input without any qualifying symbol stores no rows.
    The line items stand in ``reports``, once for each report instead of once for
    each of its sessions; :func:`stored_panel` joins them on.
    ``inputs``, when already at hand, saves reading the file vocabulary again.
    """

    def write(path: str) -> None:
        ready = inputs if inputs is not None else common.panel_inputs(spark, root)
        reports = write_and_release(ready.reports, f"{path}/reports")
        rows = build_panel(ready.prices, reports, ready.bench_returns, [], extra=OUTCOME_COLUMNS)
        write_and_release(rows if ready.has_candidates else rows.limit(0), f"{path}/rows")

    return materialized(spark, "panel", panel_key(spark, root), write)


def existing_panel_store(spark: SparkSession, root: str) -> str | None:
    """The stored panel of these inputs if one was completed, else None."""
    return stored_version(spark, "panel", panel_key(spark, root))


def stored_panel(
    spark: SparkSession, root: str, with_outcome: bool = False, inputs: common.PanelInputs | None = None
) -> DataFrame:
    """The training panel, built once per input and read back from storage,
    columns in dataset order."""
    rows, items = stored_parts(spark, root, inputs)
    columns = [*DATASET_COLUMNS, *items.columns[2:], *(OUTCOME_COLUMNS if with_outcome else ())]
    return with_line_items(rows, items).select(*[F.col(f"`{c}`") for c in columns])


def with_line_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` with the line items of their reports (see :func:`stored_parts`).

    As reports are distinct, Spark leaves the join out where no line item is read."""
    return rows.join(items.dropDuplicates(REPORT_KEY), REPORT_KEY, "left")


def stored_parts(spark: SparkSession, root: str, inputs: common.PanelInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored panel's rows, and the line items of each report by symbol and report date."""
    path = panel_store(spark, root, inputs)
    return spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/reports").drop("sector")


def stored_plan(spark: SparkSession, root: str, panel: DataFrame, fit: str = "all", approximate: bool = False) -> FeaturePlan:
    """The feature plan of the stored panel, learned on first use and then reused.

    ``fit="all"`` learns missing shares and medians from every panel row,
    ``fit="train"`` from the training rows of the by-symbol split only.  The
    plan holds a few values per column, so it is kept as one line of JSON
    beside the panel, keyed by the same input fingerprint: the preparation,
    training and scoring jobs of one input share one pass of statistics.
    """
    if fit not in ("all", "train"):
        raise ValueError(f"unknown fit {fit!r}")

    def write(path: str) -> None:
        fit_on = ordered_split(panel).where(F.col("split") == TRAIN) if fit == "train" else None
        rows, items = stored_parts(spark, root)
        if fit_on is not None:
            rows = fit_on.select(*DATASET_COLUMNS)
        plan = plan_features(panel, fit_on=fit_on, approximate=approximate, cells=cells_by_report(rows.select(*DATASET_COLUMNS), items))
        spark.createDataFrame([(json.dumps(asdict(plan)),)], "plan string").coalesce(1).write.text(path)

    key = f"{panel_key(spark, root)}-{fit}-{'approx' if approximate else 'exact'}"
    text = spark.read.text(materialized(spark, "feature_plan", key, write)).first()["value"]
    return FeaturePlan(**json.loads(text))


@dataclass
class Prepared:
    panel: DataFrame
    plan: FeaturePlan
    matrix: DataFrame


def prepare(spark: SparkSession, root: str, variant: str = "ordered") -> Prepared:
    """Panel, feature plan and training matrix for one training variant.

    ``ordered``: the by-symbol positional split, statistics over all rows.
    ``chronological``: the by-date split, statistics over all rows.
    ``leak_free``: the by-symbol split, pruning and medians from the
    training rows only.
    """
    panel = stored_panel(spark, root)
    if variant == "chronological":
        split = chronological_split(panel)
        plan = stored_plan(spark, root, panel)
    elif variant == "ordered":
        split = ordered_split(panel)
        plan = stored_plan(spark, root, panel)
    elif variant == "leak_free":
        split = ordered_split(panel)
        plan = stored_plan(spark, root, panel, fit="train")
    else:
        raise ValueError(f"unknown training variant {variant!r}")
    return Prepared(panel=panel, plan=plan, matrix=training_matrix(panel, plan, split))


def trained_model(spark: SparkSession, root: str, variant: str = "ordered", trees: int = clf.TREES) -> tuple[PipelineModel, Prepared]:
    """The fitted classifier for a variant, trained on first use and then reused."""
    prepared = prepare(spark, root, variant)

    def write(path: str) -> None:
        model = clf.train_classifier(train_rows(prepared.matrix), prepared.plan.features, trees=trees)
        clf.save_model(model, path)

    key = f"{panel_key(spark, root)}-{variant}-t{trees}-d{clf.DEPTH}-r{clf.RATE}-{clf.SUBSAMPLE}-{clf.COLSAMPLE}-s{clf.SEED}"
    model = clf.load_model(materialized(spark, "model", key, write))
    return model, prepared


def feature_missing_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Missing share per candidate feature and whether it survives pruning."""
    plan = stored_plan(spark, root, stored_panel(spark, root))
    return stats.stats_frame(spark, plan.ratios, "feature string, numeric boolean, missing_ratio double, kept boolean")


def _median_rows(plan: FeaturePlan, medians: dict[str, float | None]) -> list[dict]:
    return [{"feature": c, "median": medians.get(c), "filled": plan.filled[c]} for c in plan.features]


def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each kept feature over the whole panel."""
    plan = stored_plan(spark, root, stored_panel(spark, root))
    return stats.stats_frame(spark, _median_rows(plan, plan.medians), "feature string, median double, filled bigint")


def train_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Medians of the kept features over the training rows only."""
    panel = stored_panel(spark, root)
    plan = stored_plan(spark, root, panel)
    train = ordered_split(panel).where(F.col("split") == TRAIN)
    medians = stats.exact_medians(train, plan.features)
    return stats.stats_frame(spark, _median_rows(plan, medians), "feature string, median double, filled bigint")


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based medians for very large panels (rank error under 1%)."""
    panel = stored_panel(spark, root)
    plan = stored_plan(spark, root, panel, approximate=True)
    return stats.stats_frame(spark, _median_rows(plan, plan.medians), "feature string, median double, filled bigint")


def ordered_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Train/test by position in (symbol, date) order, first 80% train."""
    return ordered_split(stored_panel(spark, root).select("symbol", "date")).select("symbol", "date", "split")


def chronological_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Train/test by position in (date, symbol) order, first 80% train."""
    return chronological_split(stored_panel(spark, root).select("symbol", "date")).select("symbol", "date", "split")


def training_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, pruned and imputed matrix the classifier trains on."""
    return prepare(spark, root).matrix


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, symbols and date span of each part of the split."""
    split = ordered_split(stored_panel(spark, root).select("symbol", "date", "label"))
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _evaluate(spark: SparkSession, model: PipelineModel, prepared: Prepared) -> DataFrame:
    test = prepared.matrix.where(F.col("split") != TRAIN)
    scored = clf.predict(model, test, ["symbol", "date", "label"]).persist()
    try:
        return clf.classification_report(spark, scored).persist()
    finally:
        scored.unpersist()


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Train on the by-symbol split, evaluate on its test rows, keep the model.

    The model is saved with its ordered feature names; the 20 largest
    feature importances are stored beside the report.
    """
    model, prepared = trained_model(spark, root, "ordered")
    report = _evaluate(spark, model, prepared)
    clf.feature_importance(spark, model).write.parquet(fresh_path(spark, "feature_importance"))
    return report


def train_chronological(spark: SparkSession, root: str) -> DataFrame:
    """The same classifier trained and evaluated on the chronological split."""
    model, prepared = trained_model(spark, root, "chronological")
    return _evaluate(spark, model, prepared)


def train_leak_free(spark: SparkSession, root: str) -> DataFrame:
    """Pruning and medians learned from the training rows only."""
    model, prepared = trained_model(spark, root, "leak_free")
    return _evaluate(spark, model, prepared)


def train_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the classifier on the training rows; describe the fitted model as
    its ordered features with their importances."""
    model, _ = trained_model(spark, root, "ordered")
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, f, float(w)) for i, (f, w) in enumerate(zip(clf.feature_names(model), weights))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def score_panel(spark: SparkSession, root: str) -> DataFrame:
    """Probability of beating the benchmark and predicted class for every panel row."""
    model, prepared = trained_model(spark, root, "ordered")
    return clf.predict(model, prepared.matrix, ["symbol", "date", "split"])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The trained model's 20 most important features."""
    model, _ = trained_model(spark, root, "ordered")
    return clf.feature_importance(spark, model)
