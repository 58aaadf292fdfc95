"""Company profiles: the vendor's latest fetch per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.storage import latest_by_key

PROFILE_FIELDS = ["sector", "industry", "currency", "employees"]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per symbol from its latest fetch, nulls kept as delivered.

    Older fetches never fill a field the latest fetch left empty.
    """
    return latest_by_key(profiles, ["symbol"], "fetched_at", PROFILE_FIELDS)
