"""Queries that run each feed-to-store load step in isolation to expose intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from rainledger.functions.amounts import round_to_whole_mm
from rainledger.operators import pages
from rainledger.operators.attempts import attempts_within_retry_limit, with_response
from rainledger.operators.deliveries import (
    ARRIVAL_ORDER,
    validate_readings,
    filter_valid_rows,
)
from rainledger.operators.keyed import first_per_key, filter_new_keys
from rainledger.operators.numbering import with_row_number
from rainledger.operators.pulls import validate_pulls
from rainledger.operators.requests import build_page_query_string
from rainledger.plans import deliveries, rollup
from rainledger.plans.ingest import PAGE_ORDER
from rainledger.plans.sql import run_sql
from rainledger.queries.scenario import (
    CHECKED_DAY,
    FIRST_OF_MAY,
    MANUAL_RUN_TIME,
    create_empty_store,
    create_snapshot_store,
)
from rainledger.schemas import FEED_PAGES
from rainledger.sources.dataset import Dataset
from rainledger.sources.store import READINGS
from rainledger.streaming.ingest import start_page_ingest

WET_READINGS_PER_DAY = """
    SELECT station_id, local_day, count(*) AS wet_readings
    FROM (SELECT *, local_day(reading_ts) AS local_day FROM gauge_readings)
    WHERE reading_ts >= day_start(?) AND value_mm >= ?
    GROUP BY station_id, local_day
"""


def _read_valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.get_valid_pages(
        pages.deduplicate_raw_pages(Dataset(spark, data_dir).feed_pages)
    )


def _read_valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = filter_valid_rows(
        validate_readings(Dataset(spark, data_dir).incoming_readings)
    )
    return valid_df.select(*READINGS.key, "value_mm", "row_id")


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first request and its response for each fetch attempt per feed and date."""
    raw_pages_df = Dataset(spark, data_dir).feed_pages
    first_page_id = when(col("opening.request_token").isNull(), col("opening.page_id"))
    return with_response(
        attempts_within_retry_limit(raw_pages_df).withColumn("page_id", first_page_id),
        raw_pages_df,
    ).select(
        "feed_id",
        "feed_date",
        col("attempt").alias("attempt_no"),
        build_page_query_string("feed_date", lit(None)).alias("request_url"),
        "http_status",
        "body",
    )


def feed_paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last page request of each successful fetch, including its pagination token."""
    attempts_df = attempts_within_retry_limit(Dataset(spark, data_dir).feed_pages)
    return attempts_df.filter(col("reason").isNull()).select(
        "feed_id",
        "feed_date",
        "last_good.page_id",
        (col("good_pages") - 1).alias("page_no"),
        build_page_query_string("feed_date", col("last_good.request_token")).alias(
            "request_url"
        ),
    )


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the continuation token and reading group count from each valid page's body."""
    group_count = size("readings").alias("reading_groups")
    return _read_valid_pages(spark, data_dir).select(
        "page_id", "next_token", group_count
    )


def readings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages to one row per reading, with its source feed, pull, page and position."""
    return pages.flatten_readings(_read_valid_pages(spark, data_dir))


def stations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages to one row per station listing, with top-level coordinate columns."""
    return pages.flatten_stations(_read_valid_pages(spark, data_dir))


def stations_drop_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station listings after dropping the redundant device ID."""
    stations_df = stations_flatten(spark, data_dir)
    return stations_df.drop(
        "device_id", *pages.PAGE_LINEAGE_COLUMNS, *pages.STATION_POSITION_COLUMNS
    ).distinct()


def pages_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the station lists of all valid pages, keeping duplicates, numbered in load order."""
    order_columns = PAGE_ORDER + pages.STATION_POSITION_COLUMNS
    return with_row_number(
        stations_flatten(spark, data_dir), order_columns, "load_position"
    )


def page_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and timestamp range for each valid page of a pull."""
    return pages.compute_page_stats(Dataset(spark, data_dir).feed_pages).drop(
        "station_count"
    )


def page_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations on each valid page of a pull."""
    stats_df = pages.compute_page_stats(Dataset(spark, data_dir).feed_pages)
    return stats_df.select(*pages.PAGE_LINEAGE_COLUMNS, "station_count")


def row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pull, reporting what a load would accept and why it would reject the rest."""
    return validate_pulls(pages.validate_pages(Dataset(spark, data_dir).feed_pages))


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming timestamp string with its parsed timestamp."""
    validated_df = validate_readings(Dataset(spark, data_dir).incoming_readings)
    return validated_df.select("row_id", "time_text", "reading_ts")


def value_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming value with the rounded whole-millimetre value that would be stored."""
    stored_mm = round_to_whole_mm(col("value_mm")).alias("stored_mm")
    return Dataset(spark, data_dir).incoming_readings.select(
        "row_id", "value_mm", stored_mm
    )


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid incoming readings by station and timestamp, keeping the first to arrive."""
    return first_per_key(
        _read_valid_deliveries(spark, data_dir), READINGS.key, ARRIVAL_ORDER
    )


def anti_join_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incoming readings whose (station, timestamp) key is not yet stored."""
    existing_df = Dataset(spark, data_dir).readings
    return filter_new_keys(
        _read_valid_deliveries(spark, data_dir), existing_df, READINGS.key
    )


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming stations into an empty store and return them with the run timestamp."""
    store = create_empty_store(spark)
    deliveries.load_stations(
        store, Dataset(spark, data_dir).incoming_stations, MANUAL_RUN_TIME
    )
    return store.stations.read()


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored stations to a new table and read them back."""
    table = create_empty_store(spark).stations
    table.append(Dataset(spark, data_dir).stations)
    return table.read()


def batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored readings to an empty table partitioned by day and read them back."""
    table = create_empty_store(spark).readings
    table.append(Dataset(spark, data_dir).readings)
    return table.read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly table from a snapshot store."""
    return create_snapshot_store(spark, data_dir).hourly.read()


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly totals of all stored readings and return the hourly table."""
    store = create_snapshot_store(spark, data_dir)
    rollup.roll_up_all_days(store, MANUAL_RUN_TIME)
    return store.hourly.read()


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the baseline table from the months before April 2025 and read it back."""
    store = create_snapshot_store(spark, data_dir)
    rollup.rebuild_baseline(store, CHECKED_DAY, MANUAL_RUN_TIME)
    return store.baseline.read().withColumn(
        "avg_value", col("avg_value").cast("double")
    )


def parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wet readings per station and day from May 2025 on, using positional SQL parameters."""
    return run_sql(
        create_snapshot_store(spark, data_dir), WET_READINGS_PER_DAY, [FIRST_OF_MAY, 1]
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental ingest over all available pages and return the readings table."""
    store = create_snapshot_store(spark, data_dir)
    page_stream = Dataset(spark, data_dir).stream("feed_pages", FEED_PAGES)
    start_page_ingest(
        store, page_stream, clock=lambda: MANUAL_RUN_TIME
    ).awaitTermination()
    return store.readings.read()
