"""Backward as-of join.

Spark has no as-of join in SQL or the public DataFrame API.  An inequality
join would pair every price row with every report of its symbol, so instead
both sides are stacked into one stream per key, ordered by time with right
rows first on equal times, and a running ``last(..., ignorenulls)`` carries
the latest right row forward onto the left rows.  That is one shuffle by the
``by`` key and one sort, shared with any later window on the same key and
time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SIDE = "_asof_side"
_MATCH = "_asof_match"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str = "date",
    right_on: str = "report_date",
    by: str = "symbol",
    right_available: str | None = None,
) -> DataFrame:
    """Attach to each ``left`` row the latest ``right`` row of the same ``by``
    key whose time is on or before the left time.

    ``right`` must hold one row per ``(by, right_on)``; rows with a null time
    never match.  The whole right row is taken, nulls included: values are
    never filled column by column from older rows.  Left rows without a match
    get nulls.  The result has every left column followed by every right
    column except ``by``, and exactly one row per left row.

    ``right_available`` names a right column to compare with the left time
    instead of ``right_on`` (for example a publication date); the latest row
    is then the one with the greatest available time.
    """
    match_time = right_available or right_on
    payload_cols = [c for c in right.columns if c != by]
    clash = set(payload_cols) & set(left.columns)
    if clash:
        raise ValueError(f"right columns clash with left columns: {sorted(clash)}")

    # Right rows carry their time in the left time column, so the sort this
    # window needs is (by, left_on, side): later windows over (by, left_on)
    # reuse it instead of sorting again.
    right_rows = right.where(F.col(match_time).isNotNull()).select(
        F.col(by),
        F.col(match_time).alias(left_on),
        F.lit(0).alias(_SIDE),
        F.struct(*[F.col(f"`{c}`") for c in payload_cols]).alias(_MATCH),
    )
    left_rows = left.select("*", F.lit(1).alias(_SIDE))
    stacked = left_rows.unionByName(right_rows, allowMissingColumns=True)
    running = (
        Window.partitionBy(by)
        .orderBy(F.col(left_on), F.col(_SIDE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = stacked.withColumn(_MATCH, F.last(_MATCH, ignorenulls=True).over(running))
    return matched.where(F.col(_SIDE) == 1).select(
        *[F.col(f"`{c}`") for c in left.columns],
        *[F.col(f"{_MATCH}.`{c}`").alias(c) for c in payload_cols],
    )
