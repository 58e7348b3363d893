"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from decimal import Decimal

import pytest

from rainledger import schemas
from rainledger.sources.landing import ParquetInbox, Landing
from rainledger.sources.store import QUARANTINED_READINGS, SKIPPED_PAGES
from rainledger.sources.table import Table
from rainledger.streaming import alerts, ingest, liveness, showers, totals
from tests import rows
from tests.failures import interrupted
from tests.rows import (
    MAY_DAY,
    body,
    collect_sorted,
    make_feed_station,
    local,
    make_page,
)


@pytest.fixture
def inbox(store) -> ParquetInbox:
    return ParquetInbox(store.folder / "inbox", schemas.READING)


@pytest.fixture
def deliver(spark, store, inbox):
    """Append readings and run a job, optionally failing after an upsert and restarting."""

    def append_and_run(start_job, readings, fail_after=None):
        inbox.append(rows.readings(spark, readings))
        if fail_after:
            with interrupted(Table, "upsert", fail_after.name, after_write=True):
                start_job(store, inbox.stream()).awaitTermination()
        start_job(store, inbox.stream()).awaitTermination()

    return append_and_run


def test_hourly_totals_include_late_readings_and_count_replayed_batch_once(
    store, deliver
):
    start_job = totals.start_hourly_totals
    deliver(start_job, [("A", "2025-05-01 10:00", 1), ("A", "2020-01-01 00:05", 2)])
    deliver(
        start_job,
        [("A", "2020-01-01 00:00", -5), ("A", "2025-05-01 11:00", 3)],
        totals.LIVE_HOURS,
    )
    assert collect_sorted(totals.live_hours(store)) == [
        ("A", local("2020-01-01 00:00"), -3, 2),
        ("A", local("2025-05-01 10:00"), 1, 1),
        ("A", local("2025-05-01 11:00"), 3, 1),
    ]


def test_job_keeps_running_with_processing_time_trigger(spark, store, inbox):
    query = totals.start_hourly_totals(store, inbox.stream(), every="100 milliseconds")
    try:
        for count in (1, 2):
            inbox.append(rows.readings(spark, [("A", f"2025-05-01 10:0{count}", 4)]))
            query.processAllAvailable()
            assert collect_sorted(totals.live_hours(store), "total_mm") == [
                (4 * count,)
            ]
    finally:
        query.stop()


def test_late_reading_triggers_cloudburst_warning(store, deliver):
    start_job = totals.start_cloudburst_warnings
    deliver(start_job, [("A", "2025-05-01 10:00", 12), ("A", "2025-06-01 10:00", 1)])
    assert store.table(totals.CLOUDBURSTS).read().isEmpty()
    late_readings = [
        ("A", f"2025-05-01 {time}", mm)
        for time, mm in [("10:59", 8), ("11:00", 7), ("10:30", -9)]
    ]
    deliver(start_job, late_readings, totals.CLOUDBURSTS)
    warnings_df = store.table(totals.CLOUDBURSTS).read()
    assert collect_sorted(warnings_df) == [("A", local("2025-05-01 10:00"), 20, 12)]


def test_late_reading_merges_showers_across_month_boundary(store, deliver):
    start_job = showers.start_shower_tracking
    after_gap_ts = "2025-05-01 00:50:00.000001"
    deliver(
        start_job,
        [
            ("A", "2025-04-30 23:20", 1),
            ("A", "2025-05-01 00:20", 2),
            ("A", after_gap_ts, 4),
        ],
    )
    assert showers.showers(store).count() == 3
    deliver(start_job, [("A", "2025-05-01 00:35", 0)])
    deliver(start_job, [("A", "2025-04-30 23:50", 8)], showers.SHOWERS)
    assert collect_sorted(showers.showers(store)) == [
        ("A", local("2025-04-30 23:20"), local("2025-05-01 00:20"), 3, 11),
        ("A", local(after_gap_ts), local(after_gap_ts), 1, 4),
    ]


def test_cloudburst_detection_uses_no_spark_state_and_spans_midnight(
    spark, store, inbox, deliver
):
    deliver(totals.start_cloudburst_warnings, [("A", "2025-05-02 00:30", 15)])
    inbox.append(rows.readings(spark, [("A", "2025-05-01 23:45", 5)]))
    query = totals.start_cloudburst_warnings(store, inbox.stream())
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    warnings_df = store.table(totals.CLOUDBURSTS).read()
    assert collect_sorted(warnings_df) == [("A", local("2025-05-01 23:45"), 20, 15)]


def test_late_reading_only_matches_showers_from_same_station(spark):
    def make_intervals(events):
        intervals = [(station_id, local(ts), local(ts)) for station_id, ts in events]
        schema = "station_id string, start_ts timestamp, last_ts timestamp"
        return rows.make_df(spark, schema, intervals)

    existing_df = make_intervals(
        (station_id, f"{year}-05-01")
        for station_id in "ABC"
        for year in (2023, 2024, 2025)
    )
    incoming_df = make_intervals([("A", "2023-05-01 00:30"), ("B", "2025-05-01 00:10")])
    overlapping = collect_sorted(
        showers.find_overlapping_showers(incoming_df, existing_df),
        "station_id",
        "start_ts",
    )
    assert overlapping == [("A", local("2023-05-01")), ("B", local("2025-05-01"))]


def test_chunked_backlog_deduplication_prefers_first_page(spark, store):
    landing = Landing(store.folder / "landing")
    for n in (3, 1, 2):
        values = {
            "2025-05-01T12:00:00": {"A": 10 * n},
            f"2025-05-01T12:0{n}:00": {"A": 1},
        }
        landing.append(rows.pages(spark, [make_page(n, body(values))]))
    ingest.start_page_ingest(
        store, landing.stream(), pages_per_load=1
    ).awaitTermination()
    assert collect_sorted(store.hourly.read(), "value_mm") == [(13,)]


def test_chunked_backlog_deduplication_prefers_first_reading(spark, store):
    inbox = ParquetInbox(store.folder / "inbox", schemas.INCOMING_READINGS)
    backlog = [
        (3, 3.0, "12:05"),
        (2, 2.0, "12:00"),
        (1, 1.0, "12:00"),
        (4, None, "12:10"),
    ]
    incoming_rows = [
        (row_id, 1, "A", mm, f"2025-05-01T{time}:00") for row_id, mm, time in backlog
    ]
    inbox.append(rows.make_incoming_readings(spark, incoming_rows))
    ingest.start_reading_cleaner(
        store, inbox.stream(), readings_per_load=1
    ).awaitTermination()
    assert collect_sorted(store.table(ingest.CLEAN_READINGS).read(), "value_mm") == [
        (1,),
        (3,),
    ]
    assert collect_sorted(store.table(QUARANTINED_READINGS).read(), "row_id") == [(4,)]


def test_showers_merge_across_rate_limited_micro_batches(spark, store, inbox):
    for time, mm in [("11:00", 1), ("10:00", 2), ("10:30", 4)]:
        inbox.append(
            rows.readings(spark, [("A", f"2025-05-01 {time}", mm)]).coalesce(1)
        )
    query = showers.start_shower_tracking(store, inbox.stream(maxBytesPerTrigger="1"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    merged_shower = ("A", local("2025-05-01 10:00"), local("2025-05-01 11:00"), 3, 7)
    assert collect_sorted(showers.showers(store)) == [merged_shower]


def test_alert_is_raised_then_cleared(spark, store, deliver):
    store.stations.append(rows.stations(spark, {"A": (1.3, 103.8)}))
    history = [("A", "2023-05-09", 4), ("A", "2024-05-09", 7), ("A", "2025-05-09", 500)]
    store.hourly.append(rows.hours(spark, history))

    deliver(
        alerts.start_live_alerts, [("A", "2025-05-01 00:00", 6)], alerts.LIVE_ALERTS
    )
    assert collect_sorted(alerts.get_active_alerts(store)) == [
        ("A", MAY_DAY, "Gauge A", 6, Decimal("5.50"))
    ]
    deliver(alerts.start_live_alerts, [("A", "2025-05-31 23:55", -1)])
    assert alerts.get_active_alerts(store).isEmpty()


def test_out_of_order_reading_does_not_mark_station_active(spark, store, deliver):
    store.stations.append(rows.stations(spark, {"MUTE": (1.3, 103.8)}))
    start_job = liveness.start_latest_readings
    stale_ts = "2025-05-01 05:59:59"
    deliver(
        start_job,
        [
            ("A", "2025-05-01 12:00", 0),
            ("B", "2025-05-01 06:00", 2),
            ("C", stale_ts, 0),
        ],
    )
    deliver(start_job, [("C", "2025-05-01 01:00", 9)], liveness.LATEST_READINGS)
    assert collect_sorted(liveness.get_station_liveness(store)) == [
        ("A", local("2025-05-01 12:00"), 0, None, False),
        ("B", local("2025-05-01 06:00"), 2, local("2025-05-01 06:00"), False),
        ("C", local(stale_ts), 0, local("2025-05-01 01:00"), True),
        ("MUTE", None, None, None, True),
    ]


def test_readings_are_deduplicated_across_restarts(spark, store):
    inbox = ParquetInbox(store.folder / "inbox", schemas.INCOMING_READINGS)
    noon = "2025-05-01T12:00:00"

    def run_cleaner():
        ingest.start_reading_cleaner(store, inbox.stream()).awaitTermination()

    inbox.append(
        rows.make_incoming_readings(
            spark, [(1, 1, "A", None, noon), (2, 1, "A", 1.5, noon)]
        )
    )
    with interrupted(Table, "insert_new", ingest.CLEAN_READINGS.name, after_write=True):
        run_cleaner()
    inbox.append(
        rows.make_incoming_readings(spark, [(3, 2, "A", 9.0, "2025-05-01T04:00:00Z")])
    )
    run_cleaner()
    assert collect_sorted(store.table(ingest.CLEAN_READINGS).read()) == [
        ("A", local(noon), 2, 2)
    ]
    assert collect_sorted(store.table(QUARANTINED_READINGS).read(), "row_id") == [(1,)]


def test_page_ingest_loads_incrementally_and_recovers_from_failure_before_rollup(
    spark, store
):
    landing = Landing(store.folder / "landing")
    noon = "2025-05-01T12:00:00"
    later = "2025-05-01T12:05:00"

    def run_ingest():
        ingest.start_page_ingest(store, landing.stream()).awaitTermination()

    run_ingest()
    first_page = make_page(
        1,
        body(
            {noon: {"A": 1}}, [make_feed_station("A", "Alpha")], token="never followed"
        ),
    )
    landing.append(
        rows.pages(
            spark, [first_page, make_page(2, body({later: {"A": 50}}), status=500)]
        )
    )
    with interrupted(Table, "upsert", "hourly_totals", after_write=False):
        run_ingest()
    bad_reading_page = make_page(3, body({later: {"A": 60, "B": None}}))
    bad_station_page = make_page(
        4, body({noon: {"A": 70}, later: {"A": 2}}, [make_feed_station("B", None)])
    )
    landing.append(rows.pages(spark, [first_page, bad_reading_page, bad_station_page]))
    run_ingest()

    assert collect_sorted(store.hourly.read().drop("updated_at")) == [
        ("A", local(noon), 3)
    ]
    assert collect_sorted(store.stations.read(), "station_name") == [("Alpha",)]
    skip_reasons = dict(
        collect_sorted(store.table(SKIPPED_PAGES).read(), "page_id", "reason")
    )
    assert skip_reasons == {2: "status", 3: "bad_reading", 4: "bad_station"}


def test_job_started_on_empty_landing_zone_reads_dates_of_later_pages(spark, store):
    landing = Landing(store.folder / "landing")
    query = ingest.start_page_ingest(store, landing.stream(), every="100 milliseconds")
    try:
        landing.append(rows.pages(spark, [make_page(1, None, status=500)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(store.table(SKIPPED_PAGES).read()) == [
        (1, 1, MAY_DAY, "status")
    ]
