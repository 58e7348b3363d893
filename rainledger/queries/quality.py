"""Data quality checks for incoming batches, stored tables and gauges."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analytics import gauge_health, monthly, station_history, store_health
from rainledger.operators import deliveries
from rainledger.operators.rollups import monthly_baseline
from rainledger.plans import quarantine
from rainledger.queries.scenario import LAST_OF_MAY, create_snapshot_store
from rainledger.sources.dataset import Dataset
from rainledger.workspace import new_temp_folder, write_table


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid incoming readings and return the validation errors for each."""
    incoming_df = Dataset(spark, data_dir).incoming_readings
    quarantined_df = quarantine.quarantine_readings(
        create_snapshot_store(spark, data_dir), incoming_df
    )
    return deliveries.reading_validation_errors(quarantined_df)


def station_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid incoming station listings and count the violations per batch."""
    incoming_df = Dataset(spark, data_dir).incoming_stations
    quarantine.quarantine_stations(create_snapshot_store(spark, data_dir), incoming_df)
    return deliveries.station_batch_violations(incoming_df)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would insert, skip or reject in each incoming batch."""
    dataset = Dataset(spark, data_dir)
    return store_health.load_audit(dataset.incoming_readings, dataset.readings)


def rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error per station and day from rounding each reading to whole millimetres."""
    return store_health.rounding_loss(Dataset(spark, data_dir).incoming_readings)


def hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored hourly totals against stored readings and return the mismatches."""
    dataset = Dataset(spark, data_dir)
    return store_health.hourly_reconciliation(dataset.readings, dataset.hourly)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfill ranges for the consecutive days missing from the hourly table."""
    return store_health.backfill_plan(Dataset(spark, data_dir).hourly)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of each station's readings."""
    return store_health.arrival_lateness(Dataset(spark, data_dir).readings)


def station_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry for unregistered stations with data and registered stations with none."""
    dataset = Dataset(spark, data_dir)
    return store_health.station_registry_audit(
        dataset.stations, dataset.readings, dataset.hourly
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gauge's outages from the gaps between its readings."""
    return gauge_health.reading_gaps(Dataset(spark, data_dir).readings)


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per station and day."""
    return gauge_health.daily_completeness(Dataset(spark, data_dir).readings)


def sensor_fault_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored readings that are negative, implausibly high or from a stuck sensor."""
    return gauge_health.sensor_fault_flags(Dataset(spark, data_dir).readings)


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's name and location changes as an SCD Type 2 table."""
    versions_df = station_history.station_versions(
        Dataset(spark, data_dir).incoming_stations
    )
    return write_table(versions_df, new_temp_folder(spark, "station-versions"))


def totals_by_station_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rainfall by station and its listed location as of each reading."""
    dataset = Dataset(spark, data_dir)
    return station_history.totals_by_site(dataset.readings, dataset.incoming_stations)


def duplicate_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station IDs that duplicate another station's readings and so double-count a gauge."""
    return gauge_health.duplicate_gauges(Dataset(spark, data_dir).readings)


def alert_fault_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sensor faults trigger or suppress each affected station's May 2025 alert."""
    dataset = Dataset(spark, data_dir)
    baseline_df = monthly_baseline(dataset.hourly, LAST_OF_MAY)
    return monthly.alert_fault_check(
        dataset.readings, baseline_df, dataset.stations, LAST_OF_MAY
    )
