"""Reference dates and shared setup helpers for the predefined queries."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators.alerts import exceedance_alerts
from rainledger.operators.rollups import monthly_baseline
from rainledger.sources.dataset import Dataset
from rainledger.sources.store import Store
from rainledger.workspace import new_temp_folder

# Run timestamp for all manually triggered jobs.
MANUAL_RUN_TIME = datetime(2025, 6, 6, tzinfo=UTC)

# Reports check April 2025, and treat it as the last completed month.
CHECKED_DAY = date(2025, 4, 15)
REPORT_DAY = date(2025, 5, 2)

# Processing dates for the daily runs around the month boundaries.
FIRST_OF_APRIL = date(2025, 4, 1)
LAST_OF_APRIL = date(2025, 4, 30)
FIRST_OF_MAY = date(2025, 5, 1)
SECOND_OF_MAY = date(2025, 5, 2)
LAST_OF_MAY = date(2025, 5, 31)

BACKFILL_RANGE = (date(2023, 4, 1), date(2023, 5, 31))
BACKFILL_STOPPED_AFTER = date(2023, 4, 30)
INGEST_RANGE = (date(2023, 4, 1), FIRST_OF_MAY)

# Train/test cutoffs: models train on earlier data and predict from these dates onward.
NOWCAST_FROM = date(2025, 5, 22)
FORECAST_FROM = date(2024, 1, 1)


def get_scheduled_time(processing_date: date) -> datetime:
    """Return the daily run's start time: 00:15 UTC on the day after ``processing_date``."""
    return datetime.combine(processing_date + timedelta(days=1), time(0, 15), UTC)


def create_snapshot_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store backed by the snapshot in ``data_dir``, without copying it."""
    return Store.create(
        spark, new_temp_folder(spark, "store").path, snapshot_path=data_dir
    )


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty temporary store."""
    return Store.create(spark, new_temp_folder(spark, "store").path)


def get_april_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly baseline as of April 2025."""
    return monthly_baseline(Dataset(spark, data_dir).hourly, CHECKED_DAY)


def get_april_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose April 2025 total exceeds their April average, unordered."""
    dataset = Dataset(spark, data_dir)
    baseline = get_april_baseline(spark, data_dir)
    return exceedance_alerts(dataset.hourly, baseline, dataset.stations, CHECKED_DAY)
