"""Queries that isolate each calendar rule of the jobs to show the day, hour or month it selects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, month, year

from rainledger.functions import localtime
from rainledger.functions.days import Days
from rainledger.operators import requests
from rainledger.operators.rollups import filter_to_completed_months
from rainledger.queries.scenario import (
    CHECKED_DAY,
    FIRST_OF_MAY,
    LAST_OF_MAY,
    create_snapshot_store,
)
from rainledger.sources.dataset import Dataset


def _select_request_ranges(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    ranges = requests.parse_request_ranges(Dataset(spark, data_dir).run_requests)
    return ranges.select("request_id", *columns)


def _select_daily_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    calendar = requests.build_daily_run_calendar(Dataset(spark, data_dir).run_requests)
    return calendar.select("request_id", "processed_day", *columns)


def _select_readings(spark: SparkSession, data_dir: str, *columns: Column) -> DataFrame:
    return Dataset(spark, data_dir).readings.select(
        "station_id", "reading_ts", *columns
    )


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw date strings and its parsed date range."""
    return _select_request_ranges(
        spark, data_dir, "start_text", "end_text", "first_day", "last_day"
    )


def date_format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's first day as the ISO date that the feeds expect."""
    return _select_request_ranges(
        spark, data_dir, localtime.format_iso_date("first_day").alias("first_day_text")
    )


def date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end timestamp of each request's range: local midnight after its last day."""
    return _select_request_ranges(
        spark, data_dir, localtime.day_end("last_day").alias("range_end")
    )


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of the first page for each request."""
    return _select_request_ranges(
        spark, data_dir, requests.build_first_page_url("first_day").alias("request_url")
    )


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business date processed by each daily run."""
    return _select_daily_runs(spark, data_dir)


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of the month checked by each daily run."""
    return _select_daily_runs(spark, data_dir, "month_start")


def next_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day after the month checked by each daily run."""
    return _select_daily_runs(spark, data_dir, "next_month_start")


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month label used in each daily run's digest."""
    return _select_daily_runs(spark, data_dir, "month_label")


def refresh_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each daily run rebuilds the baseline."""
    return _select_daily_runs(spark, data_dir, "refreshes_baseline")


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date and hour of day of each stored reading."""
    day = localtime.local_day("reading_ts")
    hour = localtime.hour_of_day("reading_ts")
    return _select_readings(
        spark, data_dir, day.alias("local_day"), hour.alias("hour_of_day")
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly bucket of each stored reading."""
    return _select_readings(
        spark, data_dir, localtime.hour_start("reading_ts").alias("hour_ts")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local year, month and day of each hourly total."""
    day = localtime.local_day("hour_ts")
    parts = {"year_no": year(day), "month_no": month(day), "day_no": dayofmonth(day)}
    return (
        Dataset(spark, data_dir)
        .hourly.select("station_id", "hour_ts")
        .withColumns(parts)
    )


def filter_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings aggregated by a rollup of May 2025."""
    return create_snapshot_store(spark, data_dir).readings.read(
        Days.between(FIRST_OF_MAY, LAST_OF_MAY)
    )


def filter_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full month of hourly totals aggregated by an alert check on 15 April 2025."""
    return create_snapshot_store(spark, data_dir).hourly.read(
        Days.month_of(CHECKED_DAY)
    )


def filter_completed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly totals used to build the baseline in April 2025."""
    return filter_to_completed_months(Dataset(spark, data_dir).hourly, CHECKED_DAY)
