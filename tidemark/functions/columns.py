"""Scalar column helpers.

Missing values are SQL NULL throughout the library, never NaN: Spark orders
NaN above every number, so ``NaN > 1`` is true and a NaN would silently turn
into a positive label.  Readers convert NaN to NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INF = float("inf")

# A plain decimal number as written by CSV exporters: optional sign, digits
# with an optional fraction, optional exponent.  Spark's own string-to-double
# cast also accepts suffixes such as "1d" or "2f", which are not numbers here.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Infinity spelled the ways numeric exporters write it.
INFINITY_PATTERN = r"^\s*[+-]?(?i)(inf|infinity)\s*$"
# An ISO calendar date, yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Float division with the semantics of a numeric array library.

    ``x / 0`` is +inf or -inf by the sign of ``x``; ``0 / 0`` and any null
    operand give null.  A bare ``/`` would raise under ANSI mode.
    """
    a, b = _col(a), _col(b)
    return (
        F.when(b != 0, a / b)
        .when((b == 0) & (a != 0), F.signum(a) * F.lit(_INF))
    )


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null; every other value, including null, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: ColumnOrName) -> Column:
    """Keep finite values only: NaN, +inf and -inf become null."""
    c = _col(c)
    # NaN is above infinity.
    return F.when(F.abs(c) < F.lit(_INF), c)


def outperform_label(ret: ColumnOrName, benchmark_ret: ColumnOrName, unknown: str = "zero") -> Column:
    """1 when ``ret`` is strictly above ``benchmark_ret``.

    With ``unknown="zero"`` a missing side gives 0, so every row keeps a label;
    ``unknown="null"`` leaves the label null for rows whose outcome is not yet
    known.  ``+inf`` beats every finite value and ties with ``+inf``.
    """
    ret, benchmark_ret = _col(ret), _col(benchmark_ret)
    label = (ret > benchmark_ret).cast("int")
    if unknown == "zero":
        return F.coalesce(label, F.lit(0))
    if unknown == "null":
        return label
    raise ValueError(f"unknown must be 'zero' or 'null', not {unknown!r}")


def symbol_from_path(path: ColumnOrName) -> Column:
    """File name of a path without its final ``.csv``; other dots stay."""
    name = F.element_at(F.split(_col(path), "/"), -1)
    return F.regexp_replace(name, r"\.csv$", "")


def unquote_field(c: ColumnOrName) -> Column:
    """Remove the double quotes around a CSV field and undo doubled quotes."""
    c = _col(c)
    inner = F.regexp_replace(F.regexp_extract(c, r'^"(.*)"$', 1), '""', '"')
    return F.when(c.rlike(r'^".*"$'), inner).otherwise(c)


def parse_number(c: ColumnOrName) -> Column:
    """Text to double; empty or non-numeric text gives null, never an error."""
    c = _col(c)
    return (
        F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
        .when(c.rlike(INFINITY_PATTERN), F.trim(c).try_cast("double"))
    )


def parse_iso_date(c: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; empty or invalid text gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def day_distance(c: ColumnOrName, cutoff: ColumnOrName) -> Column:
    """Absolute whole days between a date column and a cutoff date."""
    return F.abs(F.datediff(_col(c), _col(cutoff)))


def fixed_decimals(c: ColumnOrName, places: int = 4) -> Column:
    """A number as text with exactly ``places`` decimals, e.g. ``0.5123``; null stays null."""
    return F.when(_col(c).isNotNull(), F.format_string(f"%.{places}f", _col(c)))
