"""Checks on the features and the model: drift over the years, what each feature
says about the outcome by itself, and whether probabilities can be believed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.training import stored_panel, stored_plan, trained_model
from tidemark.ml import classifier as clf
from tidemark.operators import stats
from tidemark.operators.splits import TEST
from tidemark.plans.dataset import known_outcomes
from tidemark.plans.preparation import candidate_features

BINS = 10


def drift(panel: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and calendar year: rows, share of missing values and exact median.

    A feature without values in a year is listed too, with a null median."""
    dated = panel.withColumn("year", F.year("date"))
    # One row a year, repeated for each feature.
    years = dated.groupBy("year").agg(F.count("*").alias("rows"))
    listed = years.select("*", F.posexplode(F.lit(features)).alias("at", "feature"))
    medians = stats.grouped_medians(stats.finite_values(dated, features, ["year"]), ["year", "at"])
    return listed.join(medians, ["year", "at"], "left").select(
        "feature", "year", "rows", ((F.col("rows") - F.coalesce("n", F.lit(0))) / F.col("rows")).alias("missing_share"), "median"
    )


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Median and missing share of every numeric feature per calendar year.

    Where they move, the rows a model learns from differ from those it scores."""
    panel = stored_panel(spark, root)
    return drift(panel, [c for c in candidate_features(panel) if stats.is_numeric(panel, c)])


def daily_rank_correlation(panel: DataFrame, features: list[str], outcome: str = "future_return") -> DataFrame:
    """Mean and spread, over dates, of each feature's rank correlation with the outcome among the symbols of a date.

    ``dates`` counts the dates on which both vary; a feature without any is listed too."""
    names = panel.sparkSession.createDataFrame(list(enumerate(features)), "at int, feature string")
    daily = stats.rank_correlations(panel, features, outcome, "date")
    found = daily.groupBy("at").agg(F.count("*").alias("dates"), F.avg("rho").alias("mean_correlation"), F.stddev_samp("rho").alias("std_correlation"))
    return names.join(found, "at", "left").select("feature", F.coalesce("dates", F.lit(0)).alias("dates"), "mean_correlation", "std_correlation")


def feature_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How well each feature alone orders the symbols of a day by their return over the next six months."""
    panel = stored_panel(spark, root, with_outcome=True)
    return daily_rank_correlation(known_outcomes(panel), stored_plan(spark, root, stored_panel(spark, root)).features)


def calibration(scored: DataFrame, bins: int = BINS) -> DataFrame:
    """Mean ``probability`` against the share with ``label`` 1, in equal bins of probability from 1 to ``bins``.

    Empty bins are listed too; probability 1 belongs to the last one."""
    # Compared with each bound, as a division could round a value over it.
    number = F.lit(1)
    for b in range(1, bins):
        number = number + (F.col("probability") >= b / bins).cast("int")
    found = scored.groupBy(number.alias("bin")).agg(F.count("*").alias("rows"), F.avg("probability").alias("mean_probability"), F.count_if(F.col("label") == 1).alias("winners"))
    listed = scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).join(found, "bin", "left").fillna(0, ["rows", "winners"])
    return listed.withColumn("win_rate", F.when(F.col("rows") > 0, F.col("winners") / F.col("rows")))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """The model's probabilities against how often held-out rows really beat the benchmark.

    Rows whose outcome is still open are left out."""
    model, prepared = trained_model(spark, root)
    known = known_outcomes(stored_panel(spark, root, with_outcome=True)).select("symbol", "date")
    held_out = prepared.matrix.where(F.col("split") == TEST).join(known, ["symbol", "date"], "left_semi")
    return calibration(clf.predict(model, held_out, ["label"]))
