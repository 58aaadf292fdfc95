"""Access to the landed vendor tables.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``: ``constituents``, ``profiles``, ``bar_feed``,
``statement_lines`` and ``financial_files``.  Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("constituents", "profiles", "bar_feed", "statement_lines", "financial_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one landed table under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The landed tables of one table root, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
