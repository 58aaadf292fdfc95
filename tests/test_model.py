"""The classifier on a planted signal, its persistence, and rankings."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions import finite_or_null


@pytest.mark.parametrize("fit", ["all", "train"])
def test_stored_feature_plan_equals_a_fresh_plan(spark, small_root, fit):
    from tidemark.jobs import training
    from tidemark.operators import stats
    from tidemark.operators.splits import TRAIN, ordered_split
    from tidemark.plans.preparation import plan_features

    panel = training.stored_panel(spark, small_root)
    fit_on = ordered_split(panel).where(F.col("split") == TRAIN) if fit == "train" else None
    fresh = plan_features(panel, fit_on=fit_on)
    first = training.stored_plan(spark, small_root, panel, fit=fit)
    again = training.stored_plan(spark, small_root, panel, fit=fit)
    assert first == fresh
    assert again == fresh
    assert fresh.filled == stats.missing_counts(panel, fresh.features)
