"""Positional train/test splits without a global window over the panel.

"The first 80 percent of rows in (a, b) order" is decided by one boundary
key: rows before it train, rows after it test, and only inside the boundary
value of the leading column does the second column matter.  The boundary is
found from counts per leading value (one small aggregate), then a single
``where`` predicate labels every row.  No task ever sorts the whole panel.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def split_boundary(df: DataFrame, order: tuple[str, str], fraction: float) -> tuple[object, object] | None:
    """The last training row's ``(lead, second)`` values, or None when no row trains.

    Keys ``order`` must be unique per row.
    """
    lead, second = order
    n = df.count()
    cut = floor(Fraction(str(fraction)) * n)
    if cut <= 0:
        return None
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(running))
    first = cum.where(F.col("_cum") >= cut).orderBy(lead).limit(1).collect()[0]
    within = cut - (first["_cum"] - first["_n"])
    rows = df.where(F.col(lead) == F.lit(first[lead])).select(second)
    nth = (
        rows.withColumn("_rn", F.row_number().over(Window.orderBy(second)))
        .where(F.col("_rn") == within)
        .collect()[0]
    )
    return first[lead], nth[second]


def split_predicate(order: tuple[str, str], boundary: tuple[object, object] | None) -> Column:
    lead, second = order
    if boundary is None:
        return F.lit(False)
    lead_value, second_value = boundary
    return (F.col(lead) < F.lit(lead_value)) | (
        (F.col(lead) == F.lit(lead_value)) & (F.col(second) <= F.lit(second_value))
    )


def positional_split(
    df: DataFrame,
    order: tuple[str, str] = ("symbol", "date"),
    fraction: float = 0.8,
    split_col: str = "split",
) -> DataFrame:
    """Label rows ``train`` for the first ``floor(fraction * n)`` rows in
    ``order`` (both ascending, strings in byte order) and ``test`` after.

    The default order is by symbol, so train and test cover the same dates
    and late symbols fall into test; ``order=("date", "symbol")`` gives a
    chronological split.  The same input always gives the same split.
    """
    boundary = split_boundary(df, order, fraction)
    is_train = split_predicate(order, boundary)
    return df.withColumn(split_col, F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def ordered_split(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """By symbol, then date: the positional split of a stacked panel."""
    return positional_split(df, ("symbol", "date"), fraction)


def chronological_split(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """By date, then symbol: every training date is on or before every test date."""
    return positional_split(df, ("date", "symbol"), fraction)
