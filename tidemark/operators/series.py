"""Per-symbol time-series windows: fills, trailing and forward returns,
moving averages and rolling volatility.

Offsets count rows, not calendar days.  All windows share one partitioning
(``symbol``) and one order (``date``), so Spark plans a single exchange and a
single sort for every feature.  One symbol's history sits in one task; its
size is bounded by the trading calendar, and parallelism comes from the
number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions import finite_or_null, ratio

# Trailing windows of the technical features, in rows.
LOOKBACKS = (5, 20, 50)
# Rows of one-row returns behind the rolling volatility.
VOLATILITY_ROWS = 20
# Forward horizon of the outcome, in rows (about six months of sessions).
HORIZON = 126

FEATURE_COLUMNS = [
    "return_5d",
    "ma_5d",
    "price_ma_ratio_5d",
    "return_20d",
    "ma_20d",
    "price_ma_ratio_20d",
    "return_50d",
    "ma_50d",
    "price_ma_ratio_50d",
    "volatility_20d",
]


def series_window(by: str = "symbol", order: str = "date") -> WindowSpec:
    return Window.partitionBy(by).orderBy(order)


def trailing_frame(n: int, by: str = "symbol", order: str = "date") -> WindowSpec:
    return series_window(by, order).rowsBetween(-(n - 1), Window.currentRow)


def forward_fill(c: str, by: str = "symbol", order: str = "date") -> Column:
    """Last non-null value at or before the row; leading nulls stay null."""
    past = series_window(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(c), ignorenulls=True).over(past)


def trailing_return(c: Column, n: int, by: str = "symbol", order: str = "date") -> Column:
    """``c[t] / c[t-n] - 1``; null in the first ``n`` rows."""
    return ratio(c, F.lag(c, n).over(series_window(by, order))) - 1


def moving_average(c: str, n: int, by: str = "symbol", order: str = "date") -> Column:
    """Mean of the last ``n`` values, null unless all ``n`` are present."""
    frame = trailing_frame(n, by, order)
    return F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame))


def rolling_std(c: Column, n: int, by: str = "symbol", order: str = "date") -> Column:
    """Sample standard deviation of the last ``n`` values, null unless all are finite."""
    frame = trailing_frame(n, by, order)
    finite = finite_or_null(c)
    return F.when(F.count(finite).over(frame) == n, F.stddev_samp(finite).over(frame))


def forward_return(c: str, horizon: int = HORIZON, by: str = "symbol", order: str = "date") -> Column:
    """``c[t+horizon] / c[t] - 1`` on raw values; null in the last ``horizon`` rows."""
    return ratio(F.lead(F.col(c), horizon).over(series_window(by, order)), F.col(c)) - 1


def add_technical_features(
    df: DataFrame,
    close: str = "close",
    lookbacks: tuple[int, ...] = LOOKBACKS,
    fill: bool = True,
    by: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Add ``return_{n}d``, ``ma_{n}d`` and ``price_ma_ratio_{n}d`` for each
    lookback, then ``volatility_20d``.

    Returns use the close carried forward over gaps when ``fill`` is true,
    the raw close otherwise; averages always use raw closes.
    """
    filled = "_close_filled"
    out = df.withColumn(filled, forward_fill(close, by, order) if fill else F.col(close))
    c = F.col(filled)
    for n in lookbacks:
        out = (
            out.withColumn(f"return_{n}d", trailing_return(c, n, by, order))
            .withColumn(f"ma_{n}d", moving_average(close, n, by, order))
            .withColumn(f"price_ma_ratio_{n}d", ratio(F.col(close), F.col(f"ma_{n}d")))
        )
    one_row = "_return_1"
    out = out.withColumn(one_row, trailing_return(c, 1, by, order))
    out = out.withColumn(f"volatility_{VOLATILITY_ROWS}d", rolling_std(F.col(one_row), VOLATILITY_ROWS, by, order))
    return out.drop(filled, one_row)
