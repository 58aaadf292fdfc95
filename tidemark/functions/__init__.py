"""Column expressions shared by every job: safe division, number and date
parsing, infinity handling and the outperformance label.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from tidemark.functions.columns import (
    day_distance,
    fixed_decimals,
    finite_or_null,
    nan_to_null,
    outperform_label,
    parse_iso_date,
    parse_number,
    ratio,
    symbol_from_path,
    unquote_field,
)

__all__ = [
    "day_distance",
    "fixed_decimals",
    "finite_or_null",
    "nan_to_null",
    "outperform_label",
    "parse_iso_date",
    "parse_number",
    "ratio",
    "symbol_from_path",
    "unquote_field",
]
