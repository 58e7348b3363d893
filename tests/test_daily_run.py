"""Daily run tests with hand-computed expected results, from two feed pages to the alert message."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rainledger.functions.days import Days
from rainledger.operators.alerts import build_alert_digest, rank_alerts
from rainledger.plans.rollup import rebuild_baseline, refresh_baseline
from rainledger.plans.runs import backfill, check_alerts, daily_run
from rainledger.sources.store import OUTBOX, REJECTED_PULLS, RUN_LOG, Store
from rainledger.sources.table import VersionedTable, Table
from tests.failures import interrupted
from tests.rows import (
    MAY_DAY,
    body,
    collect_sorted,
    make_df,
    hours,
    collect_tuples,
    make_feed_station,
    local,
    make_page,
    pages,
)

RUN_TIME = datetime(2025, 5, 2, 0, 15, tzinfo=UTC)
LAST_REFRESH = datetime(2025, 4, 2, 0, 15, tzinfo=UTC)

FIRST_BODY = body(
    {
        "2025-05-01T00:00:00+08:00": {"S001": 0.2, "S002": 2.5},
        "2025-05-01T00:05:00+08:00": {"S001": 0.4, "S002": 0.5},
        "2025-05-01T00:55:00+08:00": {"S001": 0.4},
    },
    [make_feed_station("S001", "Alpha Road"), make_feed_station("S002", "Birch Park")],
    token="p1",
)
# Renames S001, duplicates an S002 reading with a different value, and reports the unlisted S005.
SECOND_BODY = body(
    {
        "2025-05-01T00:05:00+08:00": {"S002": 9.0},
        "2025-05-01T01:00:00+08:00": {"S001": 11.5, "S003": 5.0},
        "2025-05-01T23:55:00+08:00": {"S004": 7.0, "S005": 8.0},
    },
    [
        make_feed_station("S001", "Alpha Renamed"),
        make_feed_station("S003", "Cedar Hill"),
        make_feed_station("S004", "Dune Quay"),
    ],
)
PAGES = [make_page(1, FIRST_BODY), make_page(2, SECOND_BODY, request_token="p1")]

HISTORY = [
    ("S001", "2022-05-10 08:00", 10),
    ("S001", "2023-05-10 08:00", 10),
    ("S001", "2024-05-01 00:00", 5),
    ("S001", "2024-05-31 23:00", 7),
    ("S001", "2024-06-01 00:00", 100),
    ("S002", "2022-05-15 12:00", 6),
    ("S002", "2024-05-15 12:00", 0),
    ("S003", "2024-05-20 09:00", 5),
    ("S004", "2025-04-30 23:00", 2),
    ("S005", "2024-05-20 09:00", 1),
]

ALERTS = [
    ("S001", "Alpha Road", 12, Decimal("10.67")),
    ("S002", "Birch Park", 4, Decimal("3.00")),
]
ALERT_SCHEMA = (
    "station_id string, location string, total_value long, avg_value decimal(23,2)"
)

MESSAGE = """\
The following station(s) exceeded the monthly average rainfall in May, 2025:

Station ID: S001
Location: Alpha Road
Cumulative Rainfall: 12mm
Historical Monthly Avg: 10.67mm

Station ID: S002
Location: Birch Park
Cumulative Rainfall: 4mm
Historical Monthly Avg: 3.00mm
"""


def create_store_with_history(spark, store_dir) -> Store:
    store = Store.create(spark, str(store_dir))
    store.hourly.append(hours(spark, HISTORY))
    rebuild_baseline(store, LAST_REFRESH.date(), LAST_REFRESH)
    return store


def collect_tables(store: Store) -> list:
    tables = (
        store.readings,
        store.stations,
        store.hourly,
        store.baseline,
        store.table(OUTBOX),
    )
    return [collect_sorted(table.read()) for table in tables]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Store:
    store = create_store_with_history(spark, tmp_path_factory.mktemp("daily"))
    assert collect_sorted(daily_run(store, pages(spark, PAGES), RUN_TIME)) == ALERTS
    return store


def test_deduplication_keeps_first_reading_and_station_record(finished):
    readings = collect_sorted(finished.readings.read())
    assert len(readings) == 9
    assert ("S002", local("2025-05-01 00:05"), 1, RUN_TIME) in readings
    names = collect_sorted(finished.stations.read(), "station_name")
    assert names == [("Alpha Road",), ("Birch Park",), ("Cedar Hill",), ("Dune Quay",)]


def test_readings_are_rounded_before_aggregation(finished):
    assert collect_sorted(finished.hourly.read(Days.month_of(MAY_DAY))) == [
        ("S001", local("2025-05-01 00:00"), 0, RUN_TIME),
        ("S001", local("2025-05-01 01:00"), 12, RUN_TIME),
        ("S002", local("2025-05-01 00:00"), 4, RUN_TIME),
        ("S003", local("2025-05-01 01:00"), 5, RUN_TIME),
        ("S004", local("2025-05-01 23:00"), 7, RUN_TIME),
        ("S005", local("2025-05-01 23:00"), 8, RUN_TIME),
    ]


def test_run_for_first_of_month_adds_previous_month_to_baseline(finished):
    rounded_avg = F.round("avg_value", 2).cast("string")
    assert collect_sorted(
        finished.baseline.read().withColumn("avg_value", rounded_avg)
    ) == [
        ("S001", 5, "10.67", RUN_TIME),
        ("S001", 6, "100.00", RUN_TIME),
        ("S002", 5, "3.00", RUN_TIME),
        ("S003", 5, "5.00", RUN_TIME),
        ("S004", 4, "2.00", RUN_TIME),
        ("S005", 5, "1.00", RUN_TIME),
    ]


def test_writes_alert_message_to_outbox(finished):
    (message,) = finished.table(OUTBOX).read().collect()
    assert (
        message.subject
        == "🚨 Rainfall Alert: Station(s) Exceeding Monthly Average in May, 2025"
    )
    assert message.body_text == MESSAGE
    assert message.body_html == MESSAGE.replace("\n", "<br>")
    blocks = MESSAGE.split("\n\n")[1:]
    assert message.log_text == "\n".join(
        "; ".join(block.splitlines()) + ";" for block in blocks
    )
    assert (message.n_alerts, message.checked_day) == (2, MAY_DAY)


def test_retry_is_idempotent_after_failure_at_each_step(spark, tmp_path, finished):
    store = create_store_with_history(spark, tmp_path)
    pages_df = pages(spark, PAGES)
    for step in [
        (Table, "append", "gauge_readings"),
        (Table, "upsert", "hourly_totals"),
        (Table, "append", "outbox"),
        (VersionedTable, "replace", "monthly_baseline"),
    ]:
        with interrupted(*step, after_write=True):
            daily_run(store, pages_df, RUN_TIME)
    assert collect_sorted(daily_run(store, pages_df, RUN_TIME)) == ALERTS
    assert collect_tables(store) == collect_tables(finished)


def test_writes_metrics_to_run_log(finished):
    time_range = (local("2025-05-01 00:00"), local("2025-05-01 23:55"))
    expected_metrics = ("daily", RUN_TIME, MAY_DAY, 10, 5, *time_range, 9, 0, 2)
    assert collect_sorted(finished.table(RUN_LOG).read()) == [expected_metrics]


def test_rerun_replaces_or_deletes_outbox_message(spark, tmp_path):
    store = create_store_with_history(spark, tmp_path)

    def run_and_get_alert_counts(pull_id, values):
        page_row = make_page(
            pull_id,
            body({f"2025-05-01T09:0{pull_id}:00": values}, feed_stations),
            pull_id,
        )
        daily_run(store, pages(spark, [page_row]), RUN_TIME)
        return collect_sorted(store.table(OUTBOX).read(), "n_alerts")

    feed_stations = [
        make_feed_station("S001", "Alpha Road"),
        make_feed_station("S002", "Birch Park"),
    ]
    assert run_and_get_alert_counts(1, {"S001": 20}) == [(1,)]
    assert run_and_get_alert_counts(2, {"S002": 20}) == [(2,)]
    assert run_and_get_alert_counts(3, {"S001": -99, "S002": -99}) == []


def test_alerts_fall_back_to_later_baseline_unless_it_includes_checked_month(
    spark, store, caplog
):
    store.hourly.append(hours(spark, HISTORY))
    backfill(store, pages(spark, PAGES), MAY_DAY, MAY_DAY, RUN_TIME)
    rebuild_baseline(store, date(2025, 6, 2), RUN_TIME + timedelta(days=31))
    assert check_alerts(store, MAY_DAY, baseline_before=RUN_TIME).isEmpty()
    assert "no baseline ends before May 2025" in caplog.text
    rebuild_baseline(store, date(2025, 5, 20), RUN_TIME + timedelta(days=18))
    assert (
        collect_sorted(check_alerts(store, MAY_DAY, baseline_before=RUN_TIME)) == ALERTS
    )


def test_backfill_does_not_alert_or_build_baseline(spark, store):
    store.hourly.append(hours(spark, HISTORY))
    backfill(store, pages(spark, PAGES), MAY_DAY, MAY_DAY, RUN_TIME)
    assert store.readings.read().count() == 9
    assert store.table(OUTBOX).read().isEmpty()
    assert check_alerts(store, MAY_DAY).isEmpty()


def test_backfill_matches_sequential_daily_runs(spark, tmp_path):
    previous_day = MAY_DAY - timedelta(days=1)
    # This page is for the earlier date but was fetched last, and its readings overlap the next day.
    late_readings = {
        "2025-04-30T23:55:00": {"S001": 2},
        "2025-05-01T00:00:00": {"S001": 6},
    }
    pages_df = pages(
        spark, [*PAGES, make_page(3, body(late_readings), pull_id=2, day=previous_day)]
    )
    backfill_store, daily_store = (
        Store.create(spark, str(tmp_path / name)) for name in ("one", "two")
    )

    backfill(backfill_store, pages_df, previous_day, MAY_DAY, RUN_TIME)
    for days_ago in (1, 0):
        daily_run(daily_store, pages_df, RUN_TIME - timedelta(days=days_ago))

    def collect_without_audit_columns(store: Store) -> list:
        tables = (store.readings, store.stations, store.hourly)
        return [
            collect_sorted(table.read().drop("extraction_ts", "updated_at"))
            for table in tables
        ]

    assert collect_without_audit_columns(
        backfill_store
    ) == collect_without_audit_columns(daily_store)


def test_records_rejected_pulls_without_affecting_valid_pulls(spark, store):
    noon = "2025-05-01T12:00:00"
    midnight = "2025-05-02T00:00:00"
    page_rows = [
        make_page(1, body({noon: {"A": 1}}, token="next"), pull_id=1),
        make_page(2, body(), pull_id=1, request_token="next", status=500),
        make_page(3, body({noon: {"B": 1}}, token="lost"), pull_id=2),
        make_page(
            4,
            body({noon: {"C": 1, "S1234": 1}}, [make_feed_station("C", "Cove")]),
            pull_id=3,
        ),
        make_page(
            5,
            body(
                {noon: {"D": 1}},
                [make_feed_station("D", "Dale"), make_feed_station("E", None)],
            ),
            pull_id=4,
        ),
        make_page(
            6, body({midnight: {"F": 1}}, [make_feed_station("F", "Fen")]), pull_id=5
        ),
    ]
    backfill(store, pages(spark, page_rows), MAY_DAY, MAY_DAY, RUN_TIME)

    reasons = dict(
        collect_sorted(store.table(REJECTED_PULLS).read(), "pull_id", "reason")
    )
    assert reasons == {
        1: "bad_page",
        2: "broken_chain",
        3: "bad_reading",
        4: "bad_station",
    }
    assert collect_sorted(store.readings.read(), "station_id") == [("D",), ("F",)]
    assert collect_sorted(store.stations.read(), "station_id") == [("F",)]
    # The next day's midnight reading is stored, but falls outside the rollup range.
    assert collect_sorted(store.hourly.read(), "station_id") == [("D",)]


def test_baseline_refreshes_only_for_first_of_month(spark, store):
    store.hourly.append(hours(spark, HISTORY))
    offsets = [timedelta(days=offset) for offset in (-1, 0, 1)]
    refreshed = [
        refresh_baseline(store, MAY_DAY + offset, RUN_TIME + offset)
        for offset in offsets
    ]
    assert refreshed == [False, True, False]
    assert set(collect_sorted(store.baseline.read(), "updated_at")) == {(RUN_TIME,)}
    assert store.baseline.read(before=RUN_TIME).isEmpty()


def test_alert_ranking_breaks_ties_by_station_id(spark):
    totals = {"b": 5, "B": 5, "c": 1_234, "a": -1}
    rows = [
        (station_id, "x", total, Decimal("-1000.50"))
        for station_id, total in totals.items()
    ]
    alerts_df = make_df(spark, ALERT_SCHEMA, rows)
    ranking = collect_tuples(rank_alerts(alerts_df), "alert_no", "station_id")
    assert ranking == [(1, "c"), (2, "B"), (3, "b"), (4, "a")]
    lines = build_alert_digest(alerts_df, MAY_DAY).first().log_text.splitlines()
    assert [line.split(";")[0][-1] for line in lines] == ["c", "B", "b", "a"]
    assert "1234mm" in lines[0] and "-1000.50mm" in lines[0]


def test_digest_escapes_html_only_when_enabled_and_is_empty_without_alerts(spark):
    alerts_df = make_df(spark, ALERT_SCHEMA, [("S001", "A<B & C", 2, Decimal("1.00"))])
    assert "A<B & C<br>" in build_alert_digest(alerts_df, MAY_DAY).first().body_html
    assert (
        "A&lt;B &amp; C<br>"
        in build_alert_digest(alerts_df, MAY_DAY, escape_html=True).first().body_html
    )
    assert build_alert_digest(
        make_df(spark, ALERT_SCHEMA, []), date(2025, 1, 1)
    ).isEmpty()
