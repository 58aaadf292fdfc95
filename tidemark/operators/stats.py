"""Column statistics for feature preparation: missing shares, exact and
approximate medians, and median imputation.

All statistics for all columns come from one or two aggregates over the
data; only the per-column results (one value per column) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.functions import finite_or_null

# Rank accuracy of the approximate quantile sketch: rank error <= n / ACCURACY.
ACCURACY = 10_000
# Values of one column that an exact median may collect.
MAX_COLLECTED = 10_000
# Columns per aggregate pass.  A wider aggregate outgrows generated-code
# limits and runs interpreted; Parquet reads only each pass's columns, so
# several narrow passes cost no more input than one wide pass.
COLUMNS_PER_PASS = 40


def _chunks(cols: list[str]) -> list[list[str]]:
    return [cols[i : i + COLUMNS_PER_PASS] for i in range(0, len(cols), COLUMNS_PER_PASS)]


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NumericType)


def missing(df: DataFrame, c: str) -> Column:
    """Null, and for numbers also NaN, +inf and -inf."""
    if is_numeric(df, c):
        return finite_or_null(_q(c).cast("double")).isNull()
    return _q(c).isNull()


def missing_cells(df: DataFrame, cols: list[str]) -> tuple[int, dict[str, int]]:
    """Row count and, per column, the cells :func:`missing` flags; a few
    aggregates over ``df``, one per group of columns."""
    counts: dict[str, int] = {}
    rows = 0
    for part in _chunks(cols) or [[]]:
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(part)]
        row = df.agg(*aggs).collect()[0]
        rows = row["_rows"]
        counts.update({c: row[f"m{i}"] for i, c in enumerate(part)})
    return rows, counts


def missing_ratio(
    df: DataFrame, cols: list[str], max_missing: float = 0.8, cells: tuple[int, dict[str, int]] | None = None
) -> list[dict]:
    """Per column: ``feature, numeric, missing_ratio, kept``.

    ``kept`` is numeric and a missing share strictly below ``max_missing``.
    ``cells``, the result of :func:`missing_cells` when already at hand,
    saves the aggregates over ``df``.
    """
    rows, counts = cells if cells is not None else missing_cells(df, cols)
    out = []
    for c in cols:
        ratio = (counts[c] / rows) if rows else None
        numeric = is_numeric(df, c)
        out.append(
            {
                "feature": c,
                "numeric": numeric,
                "missing_ratio": ratio,
                "kept": bool(numeric and ratio is not None and ratio < max_missing),
            }
        )
    return out


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column's finite values (an even count averages
    the two middle values); None for a column with no value.

    A quantile sketch gives two bounds around each middle rank, and counting
    tells how many values lie below, at, between and above them.  A rank that
    falls on a bound is found, however many values tie there.  Otherwise the
    part that holds it is sketched again, until at most ``MAX_COLLECTED``
    values lie in it; only those are collected.
    """
    if len(cols) > COLUMNS_PER_PASS:
        return {c: m for part in _chunks(cols) for c, m in exact_medians(df, part).items()}
    vals = [finite_or_null(_q(c).cast("double")) for c in cols]
    if not cols:
        return {}
    counts = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(vals)]).first()
    found: dict[tuple[int, int], float] = {}
    # For each column and open interval that holds a middle rank: the number of
    # values below the interval, the number within, and the ranks.
    open_parts = {(i, None, None): (0, n, {(n - 1) // 2, n // 2}) for i, n in enumerate(counts) if n}

    def within(i: int, lo: float | None, hi: float | None) -> Column:
        v = vals[i]
        return v.isNotNull() & (F.lit(True) if lo is None else v > lo) & (F.lit(True) if hi is None else v < hi)

    while open_parts:
        small = {k: part for k, part in open_parts.items() if part[1] <= MAX_COLLECTED}
        large = {k: part for k, part in open_parts.items() if part[1] > MAX_COLLECTED}
        aggs = [F.sort_array(F.collect_list(F.when(within(*k), vals[k[0]]))) for k in small]
        for k, (below, n, ranks) in large.items():
            width = 2.0 / ACCURACY
            levels = [max(0.0, (min(ranks) - below) / n - width), min(1.0, (max(ranks) - below) / n + width)]
            aggs.append(F.percentile_approx(F.when(within(*k), vals[k[0]]), levels, ACCURACY))
        row = df.agg(*[a.alias(f"a{j}") for j, a in enumerate(aggs)]).first()
        for ((i, _, _), (below, _, ranks)), band in zip(small.items(), row):
            found |= {(i, r): band[r - below] for r in ranks}
        open_parts = {}
        if not large:
            break
        bounds = row[len(small) :]
        aggs = [F.count_if(within(*k) & part) for k, (a, b) in zip(large, bounds) for v in [vals[k[0]]] for part in (v < a, v <= a, v < b, v <= b)]
        row = df.agg(*[a.alias(f"a{j}") for j, a in enumerate(aggs)]).first()
        for j, (((i, lo, hi), (below, n, ranks)), (a, b)) in enumerate(zip(large.items(), bounds)):
            # Values up to the end of each part, and the part: an interval or a bound.
            ends = list(zip((*row[4 * j : 4 * j + 4], n), ((lo, a), a, (a, b), b, (b, hi))))
            for r in ranks:
                before = 0
                for end, part in ends:
                    if r < below + end:
                        if isinstance(part, tuple):
                            open_parts.setdefault((i, *part), (below + before, end - before, set()))[2].add(r)
                        else:
                            found[i, r] = part
                        break
                    before = end
    return {c: (found[i, (n - 1) // 2] + found[i, n // 2]) / 2.0 if (n := counts[i]) else None for i, c in enumerate(cols)}


def finite_values(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """The finite values of ``cols``, one a row, as ``at`` (the column's place in ``cols``) and ``value``.

    Missing values are dropped before anything is shuffled."""
    cells = F.array(*[_q(c).cast("double") for c in cols])
    # A comparison with null is null; NaN is above infinity.
    return df.select(*keep, F.posexplode(cells).alias("at", "value")).where(F.abs("value") < float("inf"))


def grouped_medians(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys``, the number of values ``n`` and their exact ``median`` (an even count averages the two middle values).

    A sketch gives two bounds around each group's middle.  Values below them
    are only counted and values above dropped, so that no task sorts a whole
    group.  There must be few enough groups to broadcast their bounds; keys and
    values must not be null.
    """
    levels = [0.5 - 4.0 / ACCURACY, 0.5 + 4.0 / ACCURACY]
    bounds = df.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx(value, levels, ACCURACY).alias("_bounds"))
    near = df.join(F.broadcast(bounds), keys).where(F.col(value) <= F.col("_bounds")[1])
    # All values below the bounds share the group of null, which sorts first.
    counts = near.groupBy(*keys, "n", F.when(F.col(value) >= F.col("_bounds")[0], F.col(value)).alias("_value")).agg(F.count("*").alias("_times"))
    up_to = F.sum("_times").over(Window.partitionBy(*keys).orderBy("_value"))
    ranked = counts.withColumn("_below", up_to - F.col("_times"))
    middle = [F.max(F.when(F.col("_below") <= F.expr(rank), F.col("_value"))) for rank in ("(n - 1) div 2", "n div 2")]
    return ranked.groupBy(*keys, "n").agg(((middle[0] + middle[1]) / 2).alias("median"))


def average_rank(value: str, by: list[str]) -> Column:
    """The row's rank by ``value`` within ``by``, from 1; equal values share their average rank."""
    order = Window.partitionBy(*by).orderBy(value)
    equal = F.count("*").over(order.rangeBetween(Window.currentRow, Window.currentRow))
    return F.rank().over(order) + (equal - 1) / 2


def rank_correlations(df: DataFrame, cols: list[str], target: str, by: str) -> DataFrame:
    """Spearman's rho between each of ``cols`` and ``target`` among the rows of each ``by``.

    Returns ``at`` (the column's place), ``by`` and ``rho``.  Rows where the
    column is missing are left out before ranking; groups in which either side
    is constant are left out of the result.  ``target`` may be infinite.
    """
    group = ["at", by]
    ranked = finite_values(df, cols, [by, target]).withColumns({"_a": average_rank("value", group), "_b": average_rank(target, group)})
    # The built-in correlation fails where one side is constant.
    rho = F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b"))
    found = ranked.groupBy(*group).agg(rho.alias("rho"), *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in ("_a", "_b")])
    return found.where("_a_varies and _b_varies").select(*group, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("rho"))).alias("rho"))


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = ACCURACY) -> dict[str, float | None]:
    """A value of each column whose rank lies within ``n / accuracy`` of the middle."""
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(finite_or_null(_q(c).cast("double")), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)]
    ).collect()[0]
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def missing_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Per column: null or non-finite cells, the cells an imputation fills."""
    out: dict[str, int] = {}
    for part in _chunks(cols):
        row = df.agg(*[F.count_if(finite_or_null(_q(c).cast("double")).isNull()).alias(f"m{i}") for i, c in enumerate(part)]).collect()[0]
        out.update({c: row[f"m{i}"] for i, c in enumerate(part)})
    return out


def impute(df: DataFrame, fills: dict[str, float | None], default: float | None = None) -> DataFrame:
    """Non-finite values become null, then nulls take the column's fill value
    (``default`` when the fill is None).  Columns come back as doubles."""
    columns = []
    for c in df.columns:
        if c not in fills:
            columns.append(_q(c))
            continue
        fill = fills[c] if fills[c] is not None else default
        cleaned = finite_or_null(_q(c).cast("double"))
        columns.append((cleaned if fill is None else F.coalesce(cleaned, F.lit(fill).cast("double"))).alias(c))
    return df.select(*columns)


def stats_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small per-column statistics table as a DataFrame."""
    fields = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schema)
