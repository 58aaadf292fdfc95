"""Each candidate symbol's latest feature row, maintained while bars stream in.

After a micro-batch is added to the price table, only the symbols it
touched are recomputed: their stored history (one symbol's sessions, bounded
by the calendar) gives the features, the latest row is picked, and the
report is matched as of that row.  Late and revised sessions therefore
change the history they belong to.  The touched symbols' rows are added to the
snapshot table, where each symbol's newest row counts, so a replayed batch does
no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.asof import asof_join
from tidemark.operators.series import FEATURE_COLUMNS, add_technical_features
from tidemark.operators.snapshots import latest_row
from tidemark.sources.bars import clean_bars
from tidemark.sources.versions import VersionedTable, newest_refresh
from tidemark.streaming.ingest import add_batch, price_upsert, read_landing, run_until_caught_up, stored_prices

SNAPSHOT_COLUMNS = ["symbol", "date", "close", "volume", "report_date", *FEATURE_COLUMNS]


def feature_tracker(
    spark: SparkSession,
    price_table: str,
    snapshot_table: str,
    universe: DataFrame,
    candidates: DataFrame,
    reports: DataFrame,
):
    """Micro-batch handler: upsert prices, then refresh the touched
    candidates' latest feature rows.

    The stored row keeps a null close, so a symbol whose newest session has
    no close still replaces its older snapshot; readers drop it.
    """
    upsert = price_upsert(spark, price_table, universe)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        touched = (
            clean_bars(batch).select("symbol").distinct().join(candidates.select("symbol"), "symbol", "left_semi")
        )
        history = stored_prices(spark, price_table).join(touched, "symbol", "left_semi")
        latest = latest_row(add_technical_features(history))
        snapshot = asof_join(latest, reports.select("symbol", "report_date")).select(*SNAPSHOT_COLUMNS)
        add_batch(VersionedTable(spark, snapshot_table, SNAPSHOT_SCHEMA), snapshot, newest_refresh)

    return handle


def track_latest_features(
    spark: SparkSession,
    landing: str,
    schema,
    universe: DataFrame,
    candidates: DataFrame,
    reports: DataFrame,
    price_table: str,
    snapshot_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    stream = read_landing(spark, landing, schema, files_per_batch)
    handler = feature_tracker(spark, price_table, snapshot_table, universe, candidates, reports)
    return run_until_caught_up(stream, handler, checkpoint)


SNAPSHOT_SCHEMA = "symbol string, date date, close double, volume long, report_date date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)


def stored_snapshot(spark: SparkSession, snapshot_table: str) -> DataFrame:
    newest = newest_refresh(VersionedTable(spark, snapshot_table, SNAPSHOT_SCHEMA).changes())
    return newest.where(F.col("close").isNotNull()).select(*SNAPSHOT_COLUMNS)
