"""Queries that run each streaming job over a full table, most with a mid-stream restart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rainledger import schemas
from rainledger.queries.scenario import create_snapshot_store
from rainledger.sources.dataset import Dataset
from rainledger.sources.landing import BATCH_LIMIT_OPTIONS, ParquetInbox, Landing
from rainledger.sources.store import READINGS, Store
from rainledger.streaming import alerts, ingest, liveness, showers, totals
from rainledger.streaming.replay import replay


def _replay_stored_readings(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[Store, DataFrame], StreamingQuery],
) -> Store:
    """Replay all stored readings through a job in ingestion order and return its store."""
    store = create_snapshot_store(spark, data_dir)
    inbox_factory = partial(ParquetInbox, schema=schemas.READING)
    readings = Dataset(spark, data_dir).readings
    replay(
        readings,
        "extraction_ts",
        inbox_factory,
        partial(start_job, store),
        **BATCH_LIMIT_OPTIONS
    )
    return store


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest and aggregate feed pages, and return the hourly table."""
    store = create_snapshot_store(spark, data_dir)
    start_job = partial(ingest.start_page_ingest, store)
    replay(Dataset(spark, data_dir).feed_pages, "page_id", Landing, start_job)
    return store.hourly.read().drop("updated_at")


def stream_deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate a raw stream so that each valid reading appears exactly once."""
    store = create_snapshot_store(spark, data_dir)
    inbox_factory = partial(ParquetInbox, schema=schemas.INCOMING_READINGS)
    start_job = partial(ingest.start_reading_cleaner, store)
    replay(
        Dataset(spark, data_dir).incoming_readings, "row_id", inbox_factory, start_job
    )
    return store.table(ingest.CLEAN_READINGS).read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly totals, updating them for late-arriving readings."""
    return totals.live_hours(
        _replay_stored_readings(spark, data_dir, totals.start_hourly_totals)
    )


def stream_heavy_rain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming cloudburst warnings: one-hour sliding windows with at least 20 mm."""
    store = create_snapshot_store(spark, data_dir)
    readings = Dataset(spark, data_dir).stream(
        READINGS.name, schemas.READING, **BATCH_LIMIT_OPTIONS
    )
    totals.start_cloudburst_warnings(store, readings).awaitTermination()
    return store.table(totals.CLOUDBURSTS).read()


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active streaming alerts for stations above their monthly average."""
    return alerts.get_active_alerts(
        _replay_stored_readings(spark, data_dir, alerts.start_live_alerts)
    )


def stream_shower_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming readings into showers, each ending after 30 minutes without rain."""
    store = _replay_stored_readings(spark, data_dir, showers.start_shower_tracking)
    return showers.showers(store)


def stream_station_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading and whether it has stopped reporting."""
    store = _replay_stored_readings(spark, data_dir, liveness.start_latest_readings)
    return liveness.get_station_liveness(store)
