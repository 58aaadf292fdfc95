"""Reference SQL (DuckDB dialect) for the financials jobs.

The files are parsed here with DuckDB's own list and regex functions, an
independent route to the same long form as the Spark parser.
"""

from __future__ import annotations

from tidemark.jobs.panel_sql import REFRESH_PRICES_SQL

_UNQUOTE = "(CASE WHEN regexp_full_match(f, '\".*\"') THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"
_FIELDS = (
    "list_transform(regexp_extract_all({line}, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), lambda f: "
    + _UNQUOTE
    + ")"
)


def _fields(line: str) -> str:
    return _FIELDS.format(line=line)


def _number(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"OR regexp_full_match({x}, '\\s*[+-]?(?i:inf|infinity)\\s*') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def _iso_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({x} AS DATE) END)"


FILES_SQL = f"""
SELECT symbol, path, {_fields("lines[1]")} AS header, lines[2:] AS data
FROM (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\\.csv$', '') AS symbol, path,
         list_filter(list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\\r$', '')), lambda x: x <> '') AS lines
  FROM financial_files
)
"""

LINES_SQL = f"""
SELECT symbol, path, header, line_no, cells,
       {_iso_date("cells[coalesce(list_position(header, 'report_date'), 0)]")} AS report_date,
       nullif(cells[coalesce(list_position(header, 'sector'), 0)], '') AS sector
FROM (
  SELECT symbol, path, header, line_no, {_fields("line")} AS cells
  FROM (SELECT symbol, path, header, unnest(data) AS line, generate_subscripts(data, 1) AS line_no FROM ({FILES_SQL}))
)
"""

READ_FINANCIAL_FILES_SQL = f"""
SELECT symbol, report_date, metric, {_number("cell")} AS value, sector
FROM (
  SELECT symbol, report_date, sector, unnest(header) AS metric, unnest(cells[1:len(header)]) AS cell
  FROM ({LINES_SQL})
)
WHERE metric NOT IN ('symbol', 'report_date', 'sector')
"""

SPARSE_REPORTS_SQL = f"""
SELECT symbol, report_date, filled, total, filled / total AS filled_share,
       report_date = max(report_date) OVER (PARTITION BY symbol) AS is_latest
FROM (
  SELECT symbol, report_date, count(value) AS filled, count(*) AS total
  FROM ({READ_FINANCIAL_FILES_SQL}) WHERE report_date IS NOT NULL GROUP BY symbol, report_date
)
QUALIFY filled / total < 0.2
"""

METRIC_CATALOG_SQL = f"""
WITH names AS (
  SELECT DISTINCT path, unnest(header) AS metric, len(data) AS data_rows FROM ({FILES_SQL})
),
cells AS (
  SELECT path, metric, count(*) FILTER (WHERE cell IS NOT NULL AND cell <> '') AS filled
  FROM (SELECT path, unnest(header) AS metric, unnest(cells[1:len(header)]) AS cell FROM ({LINES_SQL}))
  GROUP BY path, metric
)
SELECT n.metric, count(*) AS files, sum(n.data_rows)::BIGINT AS cells, coalesce(sum(c.filled), 0)::BIGINT AS filled,
       count(*) / (SELECT count(*) FROM financial_files) AS share_files
FROM names n LEFT JOIN cells c USING (path, metric)
WHERE n.metric NOT IN ('symbol', 'report_date', 'sector')
GROUP BY n.metric
"""

_LATEST_CELLS = """
SELECT symbol, statement, report_date, metric, value FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, statement, report_date, metric ORDER BY fetched_at DESC) AS rn
  FROM statement_lines WHERE symbol IN (SELECT symbol FROM constituents)
) WHERE rn = 1
"""

BUILD_FINANCIALS_SQL = f"""
WITH cells AS ({_LATEST_CELLS}),
flags AS (
  SELECT symbol, metric, bool_or(statement = 'income') AS inc, bool_or(statement = 'balance_sheet') AS bal
  FROM cells GROUP BY symbol, metric
),
named AS (
  SELECT c.symbol, c.report_date,
         CASE WHEN c.statement = 'balance_sheet' AND f.inc THEN c.metric || '_bal'
              WHEN c.statement = 'cash_flow' AND (f.inc OR f.bal) THEN c.metric || '_cf'
              ELSE c.metric END AS metric,
         c.value
  FROM cells c JOIN flags f USING (symbol, metric)
  WHERE c.symbol IN (SELECT symbol FROM cells GROUP BY symbol HAVING bool_or(statement = 'income'))
),
prof AS (
  SELECT symbol, sector FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) AS rn FROM profiles
  ) WHERE rn = 1
)
SELECT d.symbol, d.report_date, n.metric, x.value, p.sector
FROM (SELECT DISTINCT symbol, report_date FROM named) d
JOIN (SELECT DISTINCT symbol, metric FROM named) n USING (symbol)
LEFT JOIN named x ON x.symbol = d.symbol AND x.report_date = d.report_date AND x.metric = n.metric
LEFT JOIN prof p ON p.symbol = d.symbol
"""

PIVOT_CORE_METRICS_SQL = f"""
SELECT symbol, report_date, any_value(sector) AS sector,
       max(value) FILTER (WHERE metric = 'Total Revenue') AS total_revenue,
       max(value) FILTER (WHERE metric = 'Net Income') AS net_income,
       max(value) FILTER (WHERE metric = 'Diluted EPS') AS diluted_eps,
       max(value) FILTER (WHERE metric = 'Total Assets') AS total_assets,
       max(value) FILTER (WHERE metric = 'Stockholders Equity') AS stockholders_equity,
       max(value) FILTER (WHERE metric = 'Total Liabilities Net Minority Interest') AS total_liabilities,
       max(value) FILTER (WHERE metric = 'Free Cash Flow') AS free_cash_flow
FROM ({BUILD_FINANCIALS_SQL}) GROUP BY symbol, report_date
"""

ASOF_STATEMENT_METRICS_SQL = f"""
SELECT p.symbol, p.date, p.close, c.report_date, c.total_revenue, c.net_income, c.diluted_eps
FROM ({REFRESH_PRICES_SQL}) p
ASOF LEFT JOIN ({PIVOT_CORE_METRICS_SQL}) c ON p.symbol = c.symbol AND p.date >= c.report_date
"""

ASOF_KNOWN_FUNDAMENTALS_SQL = f"""
WITH income AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS known FROM statement_lines WHERE statement = 'income'
), newest AS (
  SELECT d.symbol, d.day, max(i.report_date) AS report_date
  FROM (SELECT DISTINCT symbol, known AS day FROM income) d JOIN income i ON i.symbol = d.symbol AND i.known <= d.day
  GROUP BY d.symbol, d.day
), states AS (
  SELECT n.symbol, n.day, n.report_date, min(i.known) AS known_since,
         first(i.value ORDER BY i.fetched_at DESC) FILTER (WHERE i.metric = 'Total Revenue') AS total_revenue,
         first(i.value ORDER BY i.fetched_at DESC) FILTER (WHERE i.metric = 'Net Income') AS net_income,
         first(i.value ORDER BY i.fetched_at DESC) FILTER (WHERE i.metric = 'Diluted EPS') AS diluted_eps
  FROM newest n JOIN income i ON i.symbol = n.symbol AND i.report_date = n.report_date AND i.known <= n.day
  GROUP BY n.symbol, n.day, n.report_date
)
SELECT p.symbol, p.date, p.close, s.report_date, s.known_since, s.total_revenue, s.net_income, s.diluted_eps
FROM ({REFRESH_PRICES_SQL}) p ASOF LEFT JOIN states s ON p.symbol = s.symbol AND p.date >= s.day
"""

STATEMENT_REVISIONS_SQL = """
SELECT symbol, statement, report_date, metric,
       count(DISTINCT fetched_at) AS fetches, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       first(value ORDER BY fetched_at DESC) AS last_value
FROM statement_lines GROUP BY symbol, statement, report_date, metric
HAVING count(DISTINCT value) >= 2
"""

SYMBOLS_WITHOUT_INCOME_SQL = """
SELECT symbol, list_sort(list(DISTINCT statement)) AS statements, count(*) AS cells
FROM statement_lines WHERE symbol IN (SELECT symbol FROM constituents)
GROUP BY symbol HAVING NOT bool_or(statement = 'income')
"""

_WIDE_REPORT_LINES = f"""
SELECT symbol, report_date, cells, header FROM ({LINES_SQL}) WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, report_date ORDER BY line_no) = 1
"""


def _report_value(name: str) -> str:
    return _number(f"cells[coalesce(list_position(header, '{name}'), 0)]")


ASOF_LATEST_REPORT_SQL = f"""
SELECT p.symbol, p.date, p.close, r.report_date, r.revenue, r.net_income, r.diluted_eps
FROM ({REFRESH_PRICES_SQL}) p
ASOF LEFT JOIN (
  SELECT symbol, report_date, {_report_value("Total Revenue")} AS revenue,
         {_report_value("Net Income")} AS net_income, {_report_value("Diluted EPS")} AS diluted_eps
  FROM ({_WIDE_REPORT_LINES})
) r ON p.symbol = r.symbol AND p.date >= r.report_date
"""

ASOF_WITH_REPORTING_LAG_SQL = f"""
SELECT p.symbol, p.date, r.report_date, r.available_date, r.revenue, r.net_income, r.diluted_eps
FROM ({REFRESH_PRICES_SQL}) p
ASOF LEFT JOIN (
  SELECT symbol, report_date, CAST(report_date + INTERVAL 45 DAY AS DATE) AS available_date,
         {_report_value("Total Revenue")} AS revenue,
         {_report_value("Net Income")} AS net_income, {_report_value("Diluted EPS")} AS diluted_eps
  FROM ({_WIDE_REPORT_LINES})
) r ON p.symbol = r.symbol AND p.date >= r.available_date
"""

FUNDAMENTAL_COVERAGE_SQL = f"""
SELECT symbol, count(*) AS rows, count(report_date) AS matched, min(report_date) AS first_report_date,
       count(report_date) / count(*) AS matched_share
FROM ({ASOF_LATEST_REPORT_SQL}) GROUP BY symbol
"""
