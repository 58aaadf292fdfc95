"""Reference SQL (DuckDB dialect) for the price and panel jobs.

Each constant states, over the landed tables registered as views under
their own names, what one job returns.  The tests run them in DuckDB and
compare with the Spark job.  Fragments are composed with f-strings so every
statement stays self-contained.
"""

from __future__ import annotations


def _ratio(a: str, b: str) -> str:
    """Float division: x/0 is +-inf by the sign of x, 0/0 and nulls are null."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) "
        f"WHEN ({b}) = 0 AND ({a}) <> 0 THEN sign({a}) * 'inf'::DOUBLE END)"
    )


def _finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


READ_UNIVERSE_SQL = "SELECT DISTINCT symbol FROM constituents WHERE symbol IS NOT NULL"

REFRESH_PRICES_SQL = f"""
SELECT symbol, date, close, volume FROM (
  SELECT symbol, trade_date AS date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume,
         row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) AS rn
  FROM bar_feed
  WHERE trade_date IS NOT NULL AND trade_date >= DATE '2010-01-01'
    AND symbol IN ({READ_UNIVERSE_SQL})
) WHERE rn = 1
"""

REFRESH_BENCHMARK_SQL = """
SELECT symbol, date, close, volume FROM (
  SELECT symbol, trade_date AS date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume,
         row_number() OVER (PARTITION BY trade_date ORDER BY fetched_at DESC) AS rn
  FROM bar_feed
  WHERE symbol = 'SPY' AND trade_date IS NOT NULL AND trade_date >= DATE '2010-01-01'
) WHERE rn = 1
"""

BENCHMARK_FORWARD_RETURNS_SQL = f"""
SELECT date, close,
       {_ratio("lead(close, 126) OVER (ORDER BY date)", "close")} - 1 AS bench_return
FROM ({REFRESH_BENCHMARK_SQL})
"""

FORWARD_RETURNS_SQL = f"""
SELECT symbol, date, close,
       {_ratio("lead(close, 126) OVER (PARTITION BY symbol ORDER BY date)", "close")} - 1 AS future_return
FROM ({REFRESH_PRICES_SQL})
"""


def _features_sql(fill: bool) -> str:
    c = "c"
    filled = (
        "last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        if fill
        else "close"
    )
    parts = []
    for n in (5, 20, 50):
        frame = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        ma = f"(CASE WHEN count(close) OVER {frame} = {n} THEN avg(close) OVER {frame} END)"
        parts.append(f"{_ratio(c, f'lag({c}, {n}) OVER (PARTITION BY symbol ORDER BY date)')} - 1 AS return_{n}d")
        parts.append(f"{ma} AS ma_{n}d")
    frame20 = "(PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"
    vol = (
        f"CASE WHEN count({_finite('r1')}) OVER {frame20} = 20 "
        f"THEN stddev_samp({_finite('r1')}) OVER {frame20} END AS volatility_20d"
    )
    return f"""
SELECT symbol, date, close,
       return_5d, ma_5d, {_ratio("close", "ma_5d")} AS price_ma_ratio_5d,
       return_20d, ma_20d, {_ratio("close", "ma_20d")} AS price_ma_ratio_20d,
       return_50d, ma_50d, {_ratio("close", "ma_50d")} AS price_ma_ratio_50d,
       volatility_20d
FROM (
  SELECT *, {", ".join(parts)}, {vol}
  FROM (
    SELECT *, {_ratio(c, f"lag({c}, 1) OVER (PARTITION BY symbol ORDER BY date)")} - 1 AS r1
    FROM (SELECT *, {filled} AS c FROM ({REFRESH_PRICES_SQL}))
  )
)
"""


TECHNICAL_FEATURES_SQL = _features_sql(fill=True)

TECHNICAL_FEATURES_UNFILLED_SQL = f"""
SELECT symbol, date, return_5d, return_20d, return_50d, volatility_20d
FROM ({_features_sql(fill=False)})
"""

ALIGN_BENCHMARK_SQL = f"""
SELECT symbol, date,
       last_value(b.bench_return IGNORE NULLS) OVER (PARTITION BY p.symbol ORDER BY p.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bench_return
FROM ({REFRESH_PRICES_SQL}) p
LEFT JOIN ({BENCHMARK_FORWARD_RETURNS_SQL}) b USING (date)
"""

OUTPERFORM_LABELS_SQL = f"""
SELECT f.symbol, f.date, f.future_return, a.bench_return,
       CASE WHEN f.future_return IS NOT NULL AND a.bench_return IS NOT NULL
                 AND f.future_return > a.bench_return THEN 1 ELSE 0 END AS label,
       (f.future_return IS NOT NULL AND a.bench_return IS NOT NULL) AS known
FROM ({FORWARD_RETURNS_SQL}) f
JOIN ({ALIGN_BENCHMARK_SQL}) a USING (symbol, date)
WHERE f.symbol <> 'SPY'
"""

BENCHMARK_MISSING_DATES_SQL = f"""
SELECT p.symbol, p.date,
       (SELECT max(b.date) FROM ({REFRESH_BENCHMARK_SQL}) b WHERE b.date < p.date) AS previous_benchmark_date
FROM ({REFRESH_PRICES_SQL}) p
WHERE p.date NOT IN (SELECT date FROM ({REFRESH_BENCHMARK_SQL}))
"""


VALIDATE_BARS_SQL = """
SELECT symbol, trade_date, fetched_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN trade_date IS NULL THEN 'no_date' END,
      CASE WHEN close IS NULL OR isnan(close) THEN 'no_close' END,
      CASE WHEN NOT isnan(close) AND close <= 0 THEN 'bad_close' END,
      CASE WHEN high < low THEN 'bad_range' END,
      CASE WHEN volume < 0 THEN 'bad_volume' END], lambda r: r IS NOT NULL) AS reasons
  FROM bar_feed
) WHERE len(reasons) > 0
"""

BAR_REVISIONS_SQL = """
SELECT symbol, trade_date, count(DISTINCT fetched_at) AS deliveries,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min_null(c, fetched_at) AS first_close, arg_max_null(c, fetched_at) AS last_close
FROM (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM bar_feed WHERE trade_date IS NOT NULL)
GROUP BY symbol, trade_date
HAVING count(DISTINCT fetched_at) >= 2 AND count(DISTINCT coalesce(CAST(c AS VARCHAR), 'missing')) >= 2
"""

UNLISTED_FEED_SYMBOLS_SQL = """
SELECT symbol, count(*) AS rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       symbol IN (SELECT upper(trim(symbol)) FROM constituents) AS typed_variant
FROM bar_feed
WHERE symbol <> 'SPY' AND symbol NOT IN (SELECT symbol FROM constituents WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

LATEST_PROFILES_SQL = """
SELECT symbol, fetched_at, sector, industry, currency, employees FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) AS rn FROM profiles
) WHERE rn = 1
"""

COVERAGE_REPORT_SQL = f"""
SELECT u.symbol, coalesce(p.price_rows, 0) AS price_rows, p.last_date,
       ('financials/' || u.symbol || '.csv') IN (SELECT path FROM financial_files) AS has_file,
       u.symbol IN (SELECT symbol FROM statement_lines WHERE statement = 'income') AS has_statements,
       CASE WHEN coalesce(p.price_rows, 0) = 0 THEN 'no_prices'
            WHEN NOT (('financials/' || u.symbol || '.csv') IN (SELECT path FROM financial_files))
             AND NOT (u.symbol IN (SELECT symbol FROM statement_lines WHERE statement = 'income')) THEN 'no_financials'
            ELSE 'ok' END AS status
FROM ({READ_UNIVERSE_SQL}) u
LEFT JOIN (SELECT symbol, count(*) AS price_rows, max(date) AS last_date FROM ({REFRESH_PRICES_SQL}) GROUP BY symbol) p
USING (symbol)
"""


def _prices_fetched(condition: str) -> str:
    return REFRESH_PRICES_SQL.replace("FROM bar_feed\n", f"FROM bar_feed WHERE {condition}\n").replace(
        "  WHERE trade_date IS NOT NULL", "  AND trade_date IS NOT NULL"
    )


MERGE_PRICE_DELIVERY_SQL = f"""
SELECT b.symbol,
       count(*) FILTER (WHERE e.symbol IS NULL) AS inserted,
       count(*) FILTER (WHERE e.symbol IS NOT NULL AND (b.close IS DISTINCT FROM e.close OR b.volume IS DISTINCT FROM e.volume)) AS updated,
       count(*) FILTER (WHERE e.symbol IS NOT NULL AND b.close IS NOT DISTINCT FROM e.close AND b.volume IS NOT DISTINCT FROM e.volume) AS unchanged
FROM ({_prices_fetched("fetched_at >= TIMESTAMPTZ '2026-01-30 00:00:00+00'")}) b
LEFT JOIN ({_prices_fetched("fetched_at < TIMESTAMPTZ '2026-01-30 00:00:00+00'")}) e USING (symbol, date)
GROUP BY b.symbol
"""

# Each day's version is the refresh over all rows fetched up to its end.
PRICE_TABLE_VERSIONS_SQL = f"""
WITH bars AS (
  SELECT symbol, trade_date AS date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume,
         fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM bar_feed
  WHERE trade_date >= DATE '2010-01-01' AND symbol IN ({READ_UNIVERSE_SQL})
), days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS before, max(day) OVER () AS final FROM (SELECT DISTINCT day FROM bars)
), held AS (
  SELECT d.day, b.symbol, b.date, arg_max({{'c': close, 'v': volume}}, fetched_at) AS price
  FROM days d JOIN bars b ON b.day <= d.day GROUP BY ALL
)
SELECT d.day AS refreshed_on, count(DISTINCT h.symbol) AS symbols, count(*) AS rows,
       count(*) FILTER (p.symbol IS NULL) AS inserted,
       count(*) FILTER (p.symbol IS NOT NULL AND p.price IS DISTINCT FROM h.price) AS updated,
       count(*) FILTER (f.price IS DISTINCT FROM h.price) AS revised_later
FROM days d JOIN held h ON h.day = d.day
LEFT JOIN held p ON p.day = d.before AND p.symbol = h.symbol AND p.date = h.date
JOIN held f ON f.day = d.final AND f.symbol = h.symbol AND f.date = h.date
GROUP BY ALL
"""
