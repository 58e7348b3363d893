"""Queries that run each batch job against an isolated store and return the resulting tables."""

import math
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    row_number,
    unix_date,
    xxhash64,
)

from rainledger.analytics.store_health import daily_balance
from rainledger.functions.days import Days
from rainledger.functions.localtime import local_day
from rainledger.operators.attempts import DEFAULT_RETRIES
from rainledger.operators.rollups import aggregate_daily
from rainledger.plans import bootstrap, deliveries, ingest, rollup, runs, upkeep
from rainledger.plans.sql import run_sql
from rainledger.queries import scenario
from rainledger.queries.scenario import (
    MANUAL_RUN_TIME,
    create_empty_store,
    get_scheduled_time,
    create_snapshot_store,
)
from rainledger.sources.dataset import Dataset
from rainledger.sources.store import ARCHIVE, OUTBOX, RUN_LOG, Store
from rainledger.workspace import materialize

HEAVY_HOURS_REPORT = """
    SELECT station_id, station_name, heavy_hours, heavy_mm, :label AS report_label
    FROM (
        SELECT station_id, count(*) AS heavy_hours, sum(value_mm) AS heavy_mm
        FROM hourly_totals
        WHERE hour_ts >= day_start(:first_day)
          AND hour_ts < day_start(date_add(:last_day, 1))
          AND value_mm >= :threshold
        GROUP BY station_id
    )
    JOIN stations USING (station_id)
"""


def _create_store_with_april_baseline(spark: SparkSession, data_dir: str) -> Store:
    """Create a store whose baseline was last refreshed by the run for 1 April 2025."""
    store = create_snapshot_store(spark, data_dir)
    rollup.refresh_baseline(
        store, scenario.FIRST_OF_APRIL, get_scheduled_time(scenario.FIRST_OF_APRIL)
    )
    return store


def _read_baseline(store: Store) -> DataFrame:
    return store.baseline.read().withColumn(
        "avg_value", col("avg_value").cast("double")
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for 30 April 2025 and return its alerts."""
    pages = Dataset(spark, data_dir).feed_pages
    run_time = get_scheduled_time(scenario.LAST_OF_APRIL)
    return runs.daily_run(
        _create_store_with_april_baseline(spark, data_dir), pages, run_time
    )


def daily_run_month_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for 30 April and 1 May 2025 and return the resulting baseline."""
    store = _create_store_with_april_baseline(spark, data_dir)
    for day in (scenario.LAST_OF_APRIL, scenario.FIRST_OF_MAY):
        runs.daily_run(
            store, Dataset(spark, data_dir).feed_pages, get_scheduled_time(day)
        )
    return _read_baseline(store)


def daily_run_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for 30 April 2025, retrying pending feeds, and return one row per attempt."""
    store = _create_store_with_april_baseline(spark, data_dir)
    day = scenario.LAST_OF_APRIL
    run_time = get_scheduled_time(day)
    pages = Dataset(spark, data_dir).feed_pages.filter(col("feed_date") == day)
    feed_window = Window.partitionBy("feed_id").orderBy("pull_id")
    pulls = materialize(
        pages.groupBy("feed_id", "pull_id")
        .agg(F.min("fetched_at").alias("started_at"))
        .filter(col("started_at") >= run_time)
        .withColumn("attempt", row_number().over(feed_window))
    )
    pending_feeds = pulls.select("feed_id")
    reports = []
    for attempt in range(1, DEFAULT_RETRIES + 2):
        attempt_pulls = pulls.filter(col("attempt") == attempt).join(
            pending_feeds, "feed_id", "left_semi"
        )
        attempt_pages = pages.join(attempt_pulls, "pull_id", "left_semi")
        try:
            runs.daily_run(store, attempt_pages, run_time, required_feeds=pending_feeds)
        except runs.IngestIncomplete as exc:
            pending_feeds = exc.pending_feeds
            reports.append(
                _build_attempt_report(store, day, attempt, pending_feeds.count())
            )
        else:
            reports.append(_build_attempt_report(store, day, attempt, pending_feeds=0))
            break
    return reduce(DataFrame.union, reports)


def _build_attempt_report(
    store: Store, day: date, attempt: int, pending_feeds: int
) -> DataFrame:
    """Return a one-row snapshot of the day's stored rainfall total and outbox alert count."""
    message = store.table(OUTBOX).read().filter(col("checked_day") == day)
    return materialize(
        store.hourly.read(Days.between(day, day))
        .agg(coalesce(F.sum("value_mm"), lit(0)).alias("hourly_mm"))
        .select(
            lit(attempt).alias("attempt"),
            lit(pending_feeds).cast("long").alias("pending_feeds"),
            "hourly_mm",
            message.select("n_alerts").scalar().alias("n_alerts"),
        )
    )


def run_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for 30 April 2025 and then the backfill, and return their run log."""
    store = _create_store_with_april_baseline(spark, data_dir)
    pages = Dataset(spark, data_dir).feed_pages
    runs.daily_run(store, pages, get_scheduled_time(scenario.LAST_OF_APRIL))
    runs.backfill(store, pages, *scenario.BACKFILL_RANGE, MANUAL_RUN_TIME)
    return store.table(RUN_LOG).read().drop("run_time")


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill April and May 2023 and return the hourly table."""
    store = create_snapshot_store(spark, data_dir)
    pages = Dataset(spark, data_dir).feed_pages
    runs.backfill(store, pages, *scenario.BACKFILL_RANGE, MANUAL_RUN_TIME)
    return store.hourly.read()


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a backfill interrupted after loading April 2023, and reconcile readings with hourly totals."""
    store = create_snapshot_store(spark, data_dir)
    pages = Dataset(spark, data_dir).feed_pages
    first_day, last_day = scenario.BACKFILL_RANGE
    ingest.ingest_range(
        store, pages, first_day, scenario.BACKFILL_STOPPED_AFTER, MANUAL_RUN_TIME
    )

    reopened_store = Store(spark, store.folder.path)
    runs.backfill(reopened_store, pages, first_day, last_day, MANUAL_RUN_TIME)
    days = Days.between(first_day, last_day)
    return daily_balance(
        reopened_store.readings.read(days), reopened_store.hourly.read(days)
    )


def ingest_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed pages from April 2023 to 1 May 2025 and return the readings table."""
    store = create_snapshot_store(spark, data_dir)
    pages = Dataset(spark, data_dir).feed_pages
    ingest.ingest_range(store, pages, *scenario.INGEST_RANGE, MANUAL_RUN_TIME)
    return store.readings.read()


def ingest_range_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the station lists from April 2023 to 1 May 2025 and return the stations table."""
    store = create_snapshot_store(spark, data_dir)
    pages = Dataset(spark, data_dir).feed_pages
    ingest.ingest_stations(store, pages, *scenario.INGEST_RANGE, MANUAL_RUN_TIME)
    return store.stations.read()


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up May 2025 and return the hourly table."""
    store = create_snapshot_store(spark, data_dir)
    may_days = Days.between(scenario.FIRST_OF_MAY, scenario.LAST_OF_MAY)
    rollup.roll_up(store, may_days, MANUAL_RUN_TIME)
    return store.hourly.read()


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline refresh for 30 April to 2 May 2025 and return the stored baseline."""
    store = create_snapshot_store(spark, data_dir)
    for day in (scenario.LAST_OF_APRIL, scenario.FIRST_OF_MAY, scenario.SECOND_OF_MAY):
        rollup.refresh_baseline(store, day, get_scheduled_time(day))
    return _read_baseline(store)


def readings_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the hourly rollup and baseline up to date, and return the alerts for May 2025."""
    return runs.catch_up(
        create_snapshot_store(spark, data_dir), scenario.LAST_OF_MAY, MANUAL_RUN_TIME
    )


def store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dataset's tables into an empty store and return the store inventory."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark)
    bootstrap.import_tables(store, dataset.readings, dataset.hourly, dataset.stations)
    return bootstrap.compute_store_inventory(store)


def readings_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming readings and return the readings table."""
    store = create_snapshot_store(spark, data_dir)
    deliveries.load_readings(
        store, Dataset(spark, data_dir).incoming_readings, MANUAL_RUN_TIME
    )
    return store.readings.read()


def stations_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming station records and return the stations table."""
    store = create_snapshot_store(spark, data_dir)
    deliveries.load_stations(
        store, Dataset(spark, data_dir).incoming_stations, MANUAL_RUN_TIME
    )
    return store.stations.read()


def late_data_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving readings, recompute the affected days and return the changed hourly totals."""
    late_readings = Dataset(spark, data_dir).incoming_readings
    return deliveries.load_late_readings(
        create_snapshot_store(spark, data_dir), late_readings, MANUAL_RUN_TIME
    )


def readings_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming readings as corrections and return the changed readings."""
    corrections = Dataset(spark, data_dir).incoming_readings
    return deliveries.correct_readings(
        create_snapshot_store(spark, data_dir), corrections, MANUAL_RUN_TIME
    )


def readings_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings older than 30 days, and reconcile row counts and rainfall per station-day."""
    store = create_snapshot_store(spark, data_dir)
    upkeep.archive_expired(store, MANUAL_RUN_TIME, days_kept=30)
    retained = store.readings.read().withColumn("is_kept", lit(True))
    archived = store.table(ARCHIVE).read().withColumn("is_kept", lit(False))
    daily_totals = aggregate_daily(store.hourly.read()).withColumnRenamed(
        "total_mm", "hourly_mm"
    )
    return (
        retained.unionByName(archived)
        .groupBy("station_id", local_day("reading_ts").alias("local_day"))
        .agg(
            count_if("is_kept").alias("kept"),
            count_if(~col("is_kept")).alias("archived"),
            F.sum("value_mm").alias("reading_mm"),
        )
        .join(daily_totals, ["station_id", "local_day"], "left")
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings to separate files per load date, compact them and return daily statistics."""
    table = create_empty_store(spark).readings
    table.append(
        _repartition_by_load_date(Dataset(spark, data_dir).readings), rebalance=False
    )

    def get_file_counts(col_name: str) -> DataFrame:
        return table.file_counts().select("local_day", col("files").alias(col_name))

    files_before = materialize(get_file_counts("files_before"))
    upkeep.compact(table)
    by_day = table.read().groupBy(local_day("reading_ts").alias("local_day"))
    daily_stats = by_day.agg(
        count("*").alias("readings"),
        count_distinct("station_id").alias("station_count"),
        count_distinct(local_day("extraction_ts")).alias("loads"),
        F.sum("value_mm").alias("total_mm"),
    )
    return daily_stats.join(files_before, "local_day").join(
        get_file_counts("files_after"), "local_day"
    )


def _repartition_by_load_date(readings: DataFrame) -> DataFrame:
    """Repartition readings so that rows with different load dates never share a partition."""
    load_day = unix_date(local_day("extraction_ts"))
    row_counts = dict(readings.groupBy(load_day).count().collect())
    if not row_counts:
        return readings
    partitions_per_day = math.ceil(max(row_counts.values()) / upkeep.ROWS_PER_FILE)
    partition_offset = (
        array_position(lit(list(row_counts)), load_day) - 1
    ) * partitions_per_day
    partition_id = partition_offset + pmod(
        xxhash64("station_id", "reading_ts"), lit(partitions_per_day)
    )
    return readings.repartitionById(
        len(row_counts) * partitions_per_day, partition_id.cast("int")
    )


def parameterized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's heavy-rain hours in 2024 using a parameterized SQL query."""
    params = {
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 12, 31),
        "threshold": 10,
        "label": "it's 100% wet; --",
    }
    return run_sql(create_snapshot_store(spark, data_dir), HEAVY_HOURS_REPORT, params)
