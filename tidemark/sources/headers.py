"""Column names for headers that Spark takes for the same.

Vendors spell line items in several ways, and Spark does not tell ``Net Income``
from ``NET INCOME``.  Inside the library the second one gets a column name of its
own; the header it stands for is kept as the column's metadata, which Parquet
files store too.  :func:`with_headers` gives results their headers back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

HEADER = "header"


def column_names(headers: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A column name for each header that differs from all others, and from ``taken``, by more than case.

    A header keeps its name unless an earlier one has it; the others are numbered."""
    used, names = {t.lower() for t in taken}, {}
    for header in headers:
        name, number = header, 1
        while name.lower() in used:
            number += 1
            name = f"{header} ({number})"
        used.add(name.lower())
        names[header] = name
    return names


def named(column: Column, name: str, header: str) -> Column:
    """The column under ``name``, with its header where that differs."""
    return column.alias(name) if name == header else column.alias(name, metadata={HEADER: header})


def headers_of(df: DataFrame) -> list[str]:
    return [f.metadata.get(HEADER, f.name) for f in df.schema.fields]


def with_headers(df: DataFrame) -> DataFrame:
    """``df`` with headers for column names, as a last step: names may then differ in case only."""
    headers = headers_of(df)
    return df if headers == df.columns else df.toDF(*headers)


@contextmanager
def case_counts(spark: SparkSession) -> Iterator[None]:
    """Let files be written and opened whose column names differ in case only."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
