"""The panel, the scoring matrix and the financials against their own inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import financials

INF = float("inf")


def test_union_keeps_every_row_of_both_sources(spark, small_root):
    built = financials.build_financials(spark, small_root).count()
    read = financials.read_financial_files(spark, small_root).count()
    assert financials.union_financials(spark, small_root).count() == built + read
