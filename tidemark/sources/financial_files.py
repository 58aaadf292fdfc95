"""Per-symbol financials CSV files whose headers all differ.

A plain multi-file CSV read applies one header to every file by position and
silently puts values in the wrong columns.  Here each file is one row holding
its whole text; lines and fields are split with Spark's array functions, and
every cell is bound to its own file's header by name.  Parsing is a narrow
projection per file, so it needs no shuffle and scales with the number of
files.

CSV handled: LF or CRLF line ends, optional final line end, empty lines
skipped, fields optionally wrapped in double quotes (``""`` inside a quoted
field is one quote).  Quoted fields do not span lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_iso_date, parse_number, symbol_from_path, unquote_field
from tidemark.sources.headers import named

# Header names that carry keys rather than metrics.
KEY_FIELDS = ("symbol", "report_date", "sector")

# A comma outside double quotes: an even number of quotes follows it.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _fields(line: Column) -> Column:
    """Split one CSV line into unquoted fields.

    The quote-aware pattern scans ahead from every comma, so it is used only
    on lines that hold a quote; other lines split on plain commas.
    """
    quoted = F.transform(F.split(line, FIELD_SEPARATOR), unquote_field)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def _cell(header: Column, cells: Column, name: str) -> Column:
    """The cell under header ``name``; null when the header lacks it."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_files(financial_files: DataFrame) -> DataFrame:
    """One row per file: ``symbol, path, header`` and the array of data ``lines``."""
    lines = F.filter(
        F.transform(F.split(F.col("body"), r"\n"), lambda x: F.regexp_replace(x, r"\r$", "")),
        lambda x: x != "",
    )
    parsed = financial_files.select(
        symbol_from_path("path").alias("symbol"),
        "path",
        lines.alias("_lines"),
    )
    return parsed.select(
        "symbol",
        "path",
        F.when(F.size("_lines") > 0, _fields(F.col("_lines")[0])).otherwise(F.array().cast("array<string>")).alias("header"),
        F.when(F.size("_lines") > 1, F.slice("_lines", 2, F.size("_lines") - 1))
        .otherwise(F.array().cast("array<string>"))
        .alias("lines"),
    )


def parse_file_rows(financial_files: DataFrame) -> DataFrame:
    """As :func:`parse_files`, plus ``rows``: every data line split into cells."""
    return parse_files(financial_files).withColumn("rows", F.transform("lines", _fields))


def file_lines(financial_files: DataFrame) -> DataFrame:
    """One row per data line: ``symbol, path, line_no, header, cells``,
    with the line's ``report_date`` and ``sector`` already bound by name."""
    files = parse_files(financial_files)
    exploded = files.select("symbol", "path", "header", F.posexplode("lines").alias("line_no", "line"))
    with_cells = exploded.select("symbol", "path", "line_no", "header", _fields(F.col("line")).alias("cells"))
    with_date = with_cells.select(
        "*", _cell(F.col("header"), F.col("cells"), "report_date").alias("report_date_text")
    )
    return with_date.select(
        "*",
        parse_iso_date(F.col("report_date_text")).alias("report_date"),
        _empty_to_null(_cell(F.col("header"), F.col("cells"), "sector")).alias("sector"),
    )


def read_financial_files(financial_files: DataFrame, keep_line: bool = False) -> DataFrame:
    """Long form: one row per data line and metric header of its own file.

    ``symbol, report_date, metric, value, sector``; ``value`` is null for an
    empty or non-numeric cell, ``report_date`` null for an empty or invalid
    date.  Header-only files give no rows.
    """
    lines = file_lines(financial_files)
    pairs = lines.select(
        "symbol",
        "path",
        "line_no",
        "report_date",
        "sector",
        F.posexplode(F.arrays_zip(F.col("header").alias("metric"), F.col("cells").alias("cell"))).alias("field_no", "pair"),
    )
    out = pairs.where(F.col("pair.metric").isNotNull() & ~F.col("pair.metric").isin(*KEY_FIELDS)).select(
        "symbol",
        "report_date",
        F.col("pair.metric").alias("metric"),
        parse_number(F.col("pair.cell")).alias("value"),
        "sector",
        *(["path", "line_no", "field_no"] if keep_line else []),
    )
    return out


def header_vocabulary(financial_files: DataFrame) -> tuple[list[str], bool]:
    """Distinct metric header names across the given files, sorted, and
    whether there is any file at all (header-only files count).

    One distributed distinct, collected to the driver to fix a wide schema;
    its size is the vendor's vocabulary of line items, not the number of
    rows.  Each file also contributes one null entry, which marks that at
    least one file exists without a second scan.
    """
    entries = F.concat(F.array(F.lit(None).cast("string")), F.col("header"))
    names = (
        parse_files(financial_files)
        .select(F.explode(entries).alias("metric"))
        .where(F.col("metric").isNull() | ~F.col("metric").isin(*KEY_FIELDS))
        .distinct()
        .collect()
    )
    found = [r["metric"] for r in names]
    return sorted(m for m in found if m is not None), None in found


def wide_reports(financial_files: DataFrame, metrics: list[str], names: dict[str, str] | None = None) -> DataFrame:
    """One row per dated report: ``symbol, report_date, sector`` and one
    double column per header in ``metrics`` (null where the file lacks it),
    named as ``names`` says, by default like the header.

    A file that repeats a report date keeps its first such line.  Built by a
    projection over each line, so no pivot shuffle is needed.
    """
    # Many files may stand in one part of the table, which a single task would parse.
    files = financial_files.repartition(financial_files.sparkSession.sparkContext.defaultParallelism)
    lines = file_lines(files).where(F.col("report_date").isNotNull())
    first_line = F.min(F.struct("line_no", "path")).alias("_first")
    keep = lines.groupBy("symbol", "report_date").agg(first_line)
    chosen = lines.join(
        keep.select("symbol", "report_date", F.col("_first.line_no").alias("line_no"), F.col("_first.path").alias("path")),
        ["symbol", "report_date", "line_no", "path"],
        "left_semi",
    )
    if not metrics:
        return chosen.select("symbol", "report_date", "sector")
    # One higher-order expression looks every name up in the line's own
    # header; the resulting array is then split into columns.  The numbers are
    # an array's only element, as an expression named in a lambda is computed
    # again for every name.
    vocabulary = F.array(*[F.lit(m) for m in metrics])
    values = F.transform(
        F.array(F.transform("cells", parse_number)),
        lambda numbers: F.transform(vocabulary, lambda name: F.get(numbers, (F.array_position(F.col("header"), name) - 1).cast("int"))),
    )[0]
    aligned = chosen.select("symbol", "report_date", "sector", values.alias("_values"))
    columns = [named(F.col("_values")[i], (names or {}).get(m, m), m) for i, m in enumerate(metrics)]
    return aligned.select("symbol", "report_date", "sector", *columns)


def file_symbols(financial_files: DataFrame) -> DataFrame:
    """Symbols that have a financials file, header-only files included."""
    return financial_files.select(symbol_from_path("path").alias("symbol")).distinct()


def audit_financial_files(financial_files: DataFrame) -> DataFrame:
    """Per file: shape, header problems and date quality, header-only files included."""
    files = parse_file_rows(financial_files)
    header = F.col("header")
    metric_pos = F.filter(
        F.transform(header, lambda h, i: F.when(~h.isin(*KEY_FIELDS), i + 1)),
        lambda i: i.isNotNull(),
    )
    rd_pos = F.array_position(header, F.lit("report_date")).cast("int")
    per_line = F.transform(
        F.col("rows"),
        lambda cells: F.struct(
            parse_iso_date(F.when(rd_pos > 0, F.try_element_at(cells, rd_pos))).alias("d"),
            F.size(
                F.filter(
                    F.transform(metric_pos, lambda i: F.try_element_at(cells, i)),
                    lambda c: c.isNotNull() & (c != ""),
                )
            ).alias("filled"),
        ),
    )
    shaped = files.select(
        "symbol",
        F.size(header).cast("long").alias("fields"),
        F.size("lines").cast("long").alias("data_rows"),
        F.size(metric_pos).cast("long").alias("metrics"),
        (F.array_contains(header, "symbol") & F.array_contains(header, "report_date")).alias("keys_ok"),
        per_line.alias("_per_line"),
    )
    dates = F.filter(F.transform("_per_line", lambda s: s["d"]), lambda d: d.isNotNull())
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(dates) - 1, F.lit(1))),
        lambda i: (F.size(dates) < 2) | (F.element_at(dates, i) < F.element_at(dates, i + 1)),
    )
    filled = F.aggregate(F.transform("_per_line", lambda s: s["filled"]), F.lit(0).cast("long"), lambda a, b: a + b)
    cells = F.col("data_rows") * F.col("metrics")
    return shaped.select(
        "symbol",
        "fields",
        "data_rows",
        "metrics",
        "keys_ok",
        (F.col("data_rows") - F.size(dates)).cast("long").alias("bad_dates"),
        ascending.alias("ascending"),
        F.when(cells > 0, filled / cells).alias("filled_share"),
    )


def metric_catalog(financial_files: DataFrame) -> DataFrame:
    """Every metric header across the files: how many files hold it and how
    often its cells are filled."""
    n_files = financial_files.count()
    files = parse_file_rows(financial_files).select(
        "header",
        "rows",
        F.size("lines").cast("long").alias("data_rows"),
        F.explode(F.array_distinct("header")).alias("metric"),
    )
    pos = F.array_position(F.col("header"), F.col("metric")).cast("int")
    per_file = files.where(~F.col("metric").isin(*KEY_FIELDS)).select(
        "metric",
        "data_rows",
        F.size(
            F.filter(
                F.transform("rows", lambda cells: F.try_element_at(cells, pos)),
                lambda c: c.isNotNull() & (c != ""),
            )
        )
        .cast("long")
        .alias("filled"),
    )
    catalog = per_file.groupBy("metric").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_rows").alias("cells"),
        F.sum("filled").alias("filled"),
    )
    return catalog.select(
        "metric",
        "files",
        F.col("cells").cast("long").alias("cells"),
        F.col("filled").cast("long").alias("filled"),
        (F.col("files") / F.lit(float(n_files))).alias("share_files"),
    )


def sparse_reports(financial_files: DataFrame, max_share: float = 0.2) -> DataFrame:
    """Dated reports whose metric cells are mostly empty."""
    from pyspark.sql import Window

    long = read_financial_files(financial_files).where(F.col("report_date").isNotNull())
    per_report = long.groupBy("symbol", "report_date").agg(
        F.count(F.col("value")).alias("filled"),
        F.count(F.lit(1)).alias("total"),
    )
    latest = F.max("report_date").over(Window.partitionBy("symbol"))
    return (
        per_report.withColumn("is_latest", F.col("report_date") == latest)
        .withColumn("filled_share", F.col("filled") / F.col("total"))
        .where(F.col("filled_share") < max_share)
        .select("symbol", "report_date", "filled", "total", "filled_share", "is_latest")
    )
