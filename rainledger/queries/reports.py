"""Alerts, monthly comparisons and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analytics import dashboards, monthly
from rainledger.operators import alerts
from rainledger.plans.runs import publish_digest
from rainledger.queries.scenario import (
    CHECKED_DAY,
    REPORT_DAY,
    get_april_alerts,
    get_april_baseline,
    create_snapshot_store,
)
from rainledger.sources.dataset import Dataset
from rainledger.sources.store import OUTBOX
from rainledger.workspace import new_temp_folder, write_table


def exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stations whose April 2025 total exceeds their April average, wettest first."""
    return alerts.rank_alerts(get_april_alerts(spark, data_dir))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the April 2025 alerts to the outbox as one message and return it."""
    store = create_snapshot_store(spark, data_dir)
    publish_digest(store, get_april_alerts(spark, data_dir), CHECKED_DAY)
    return store.table(OUTBOX).read().drop("checked_day")


def monthly_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the April 2025 status of all stations, including those the alert check excludes."""
    dataset = Dataset(spark, data_dir)
    baseline_df = get_april_baseline(spark, data_dir)
    return monthly.status_board(
        dataset.hourly, baseline_df, dataset.stations, CHECKED_DAY
    )


def alert_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each historical alert would first have fired, and on how many days."""
    dataset = Dataset(spark, data_dir)
    return monthly.alert_history(dataset.hourly, dataset.stations)


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's completed months with the same calendar month in other years."""
    return monthly.monthly_anomalies(Dataset(spark, data_dir).hourly, REPORT_DAY)


def month_to_date_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's cumulative April 2025 rainfall with its historical curve."""
    return monthly.month_to_date_curve(Dataset(spark, data_dir).hourly, CHECKED_DAY)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's total, wet hours and wettest hour per day."""
    daily_df = dashboards.daily_totals(Dataset(spark, data_dir).hourly)
    return write_table(daily_df, new_temp_folder(spark, "daily-totals"))


def calendar_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, yearly and all-time totals per station and for the network."""
    return dashboards.calendar_subtotals(Dataset(spark, data_dir).hourly)


def wettest_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wettest stations for each day."""
    dataset = Dataset(spark, data_dir)
    return dashboards.wettest_stations(dataset.hourly, dataset.stations, count=5)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rainfall profile by hour of day."""
    return dashboards.diurnal_profile(Dataset(spark, data_dir).hourly)
