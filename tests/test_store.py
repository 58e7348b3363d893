"""Tests for table write semantics, with and without a base snapshot."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from rainledger import schemas
from rainledger.functions.days import Days
from rainledger.operators import keyed
from rainledger.plans.bootstrap import ConstraintError, import_tables
from rainledger.plans.deliveries import (
    correct_readings,
    load_late_readings,
    load_readings,
)
from rainledger.plans.quarantine import (
    quarantine_pages,
    quarantine_readings,
    quarantine_requests,
)
from rainledger.plans.rollup import rebuild_baseline, roll_up
from rainledger.plans.sql import run_sql
from rainledger.sources.store import REJECTED_BATCHES, Store
from rainledger.sources.table import Table, TableSpec
from tests import rows
from tests.failures import interrupted
from tests.rows import (
    OLD_TIMESTAMP,
    MAY_DAY,
    RUN_TIME,
    collect_sorted,
    make_incoming_readings,
    local,
    add_old_timestamp,
)

READINGS = [
    ("A", "2025-05-01 00:00", 1),
    ("A", "2025-05-01 00:05", 2),
    ("A", "2025-04-09 07:00", 3),
]
HOURS = [
    ("A", "2025-04-09 07:00", 30),
    ("A", "2025-05-01 00:00", 99),
    ("A", "2025-05-01 05:00", 5),
    ("A", "2025-05-20 00:00", 20),
]
FIRST_OF_MAY = Days.between(MAY_DAY, MAY_DAY)


def read_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(params=["copied", "snapshot"])
def filled(request, spark, tmp_path):
    """Yield a store seeded with READINGS and HOURS, then verify the snapshot is unchanged."""
    export_dir = tmp_path / "export"
    rows.write_dataset(
        export_dir,
        gauge_readings=add_old_timestamp(READINGS),
        hourly_totals=add_old_timestamp(HOURS),
    )
    files_before = read_files(export_dir)
    if request.param == "snapshot":
        yield Store.create(spark, str(tmp_path / "store"), str(export_dir))
    else:
        store = Store.create(spark, str(tmp_path / "store"))
        store.readings.append(rows.readings(spark, READINGS))
        store.hourly.append(rows.hours(spark, HOURS))
        yield store
    assert read_files(export_dir) == files_before


def test_rollup_updates_totals_and_preserves_other_data(filled):
    expected = add_old_timestamp([HOURS[0], ("A", "2025-05-01 00:00", 3), *HOURS[2:]])
    for _ in range(2):
        roll_up(filled, FIRST_OF_MAY, RUN_TIME)
        assert (
            collect_sorted(Store(filled.spark, filled.folder.path).hourly.read())
            == expected
        )


def test_single_day_rollup_does_not_rewrite_other_partitions(spark, store, tmp_path):
    store.hourly.import_history(rows.hours(spark, HOURS))
    store.hourly.upsert(rows.hours(spark, [("A", "2025-05-21 00:00", 4)]))
    store.readings.append(rows.readings(spark, READINGS))
    files_before = set(tmp_path.rglob("*.parquet"))
    roll_up(store, FIRST_OF_MAY, RUN_TIME)
    (new_file,) = set(tmp_path.rglob("*.parquet")) ^ files_before
    assert new_file.parent.name == "period_start=2025-05-01"
    hours = [
        HOURS[0],
        ("A", "2025-05-01 00:00", 3),
        *HOURS[2:],
        ("A", "2025-05-21 00:00", 4),
    ]
    assert collect_sorted(store.hourly.read()) == sorted(add_old_timestamp(hours))


def test_appends_and_rewrites_can_interleave_on_same_day(spark, filled):
    def make_batch(value, minute):
        return make_incoming_readings(
            spark, [(1, 1, "A", value, f"2025-05-01T00:{minute}:00")]
        )

    load_readings(filled, make_batch(4.0, "10"), RUN_TIME)
    changes_df = correct_readings(filled, make_batch(7.0, "05"), RUN_TIME)
    load_readings(filled, make_batch(8.0, "15"), RUN_TIME)

    assert collect_sorted(changes_df) == [("A", local("2025-05-01 00:05"), 2, 7, 1)]
    assert collect_sorted(filled.readings.read(), "value_mm", "extraction_ts") == [
        (1, OLD_TIMESTAMP),
        (3, OLD_TIMESTAMP),
        (4, RUN_TIME),
        (7, OLD_TIMESTAMP),
        (8, RUN_TIME),
    ]


def test_append_does_not_commit_orphaned_task_output(spark, store):
    # Simulate output left by a job that was killed after one of its tasks had finished.
    orphaned_dir = (
        store.readings.folder
        / "_temporary/0/task_1/extent=full/period_start=2025-05-01"
    )
    rows.readings(spark, READINGS[:1]).write.parquet(orphaned_dir.path)
    store.readings.insert_new(rows.readings(spark, READINGS[:1]))
    assert collect_sorted(store.readings.read()) == add_old_timestamp(READINGS[:1])


def test_retry_after_failure_between_writes_corrects_hourly_totals(spark, filled):
    late_df = make_incoming_readings(spark, [(1, 1, "A", 2.5, "2025-04-09T07:10:00")])
    with interrupted(Table, "upsert", "hourly_totals", after_write=False):
        load_late_readings(filled, late_df, RUN_TIME)
    changes_df = load_late_readings(filled, late_df, RUN_TIME)
    assert collect_sorted(changes_df) == [("A", local("2025-04-09 07:00"), 30, 6)]
    assert collect_sorted(filled.hourly.read()) == add_old_timestamp(
        [("A", "2025-04-09 07:00", 6), *HOURS[1:]]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_load_rejects_batch_with_invalid_row_and_is_idempotent(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_STATION_DAYS", broadcast_limit)
    noon = "2025-05-01T12:00:00"
    incoming_df = make_incoming_readings(
        spark,
        [
            (1, 1, "A", 1.0, noon),
            (2, 1, "A", 3e9, noon),
            (3, 2, "A", 2.0, "2025-05-01T04:00:00Z"),
            (4, 2, "A", 3.0, noon),
        ],
    )
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        load_readings(store, incoming_df, run_time)
    assert collect_sorted(store.readings.read()) == [("A", local(noon), 2, RUN_TIME)]
    assert collect_sorted(store.table(REJECTED_BATCHES).read()) == [
        ("gauge_readings", 1, 1)
    ]


def test_extreme_timestamps_are_loaded_and_rolled_up(spark, filled):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        "1582-10-10T12:00:00",
        "9999-12-31T23:59:59Z",
    ]
    incoming_df = make_incoming_readings(
        spark, [(n, 1, "OLD", 1.0, ts) for n, ts in enumerate(timestamps)]
    )
    assert load_late_readings(filled, incoming_df, RUN_TIME).count() == 3
    assert load_late_readings(filled, incoming_df, RUN_TIME).isEmpty()
    assert filled.readings.read().count() == len(READINGS) + 3
    assert filled.hourly.read().count() == len(HOURS) + 3


def test_rollup_fails_before_writing_on_int32_overflow(spark, filled):
    large_readings = [
        ("B", f"2025-05-01 03:0{minute}", 2_000_000_000) for minute in (0, 5)
    ]
    filled.readings.append(rows.readings(spark, large_readings))
    with pytest.raises(Exception, match="sum of B .* does not fit in 32 bits"):
        roll_up(filled, FIRST_OF_MAY, RUN_TIME)
    assert collect_sorted(filled.hourly.read()) == add_old_timestamp(HOURS)


def test_upsert_rejects_rows_outside_given_days(spark, filled):
    out_of_range_df = rows.hours(spark, [("B", "2025-04-10", 1)])
    with pytest.raises(Exception, match="outside the days given"):
        filled.hourly.upsert(out_of_range_df, days=FIRST_OF_MAY)
    assert collect_sorted(filled.hourly.read()) == add_old_timestamp(HOURS)


def test_rollup_with_reversed_date_range_is_noop(filled):
    roll_up(filled, Days.between(MAY_DAY, date(2025, 4, 1)), RUN_TIME)
    assert collect_sorted(filled.hourly.read()) == add_old_timestamp(HOURS)


def test_failed_refresh_preserves_previous_baseline(filled):
    rebuild_baseline(filled, date(2025, 6, 1), RUN_TIME)
    baseline_before = collect_sorted(filled.baseline.read())
    failing_df = filled.baseline.read().filter(raise_error("made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        filled.baseline.replace(failing_df, RUN_TIME + timedelta(days=30))
    assert collect_sorted(filled.baseline.read()) == baseline_before != []


@pytest.mark.parametrize(
    ("extra", "fault"),
    [
        (HOURS[0], "more than one row"),
        (("S1234", "2025-01-01", 1), "an overlong id"),
        (("B", "2025-01-01", None), "a null"),
    ],
)
def test_import_validates_all_tables_before_writing(spark, store, extra, fault):
    readings_df = rows.readings(spark, READINGS)
    hourly_df = rows.hours(spark, [*HOURS, extra])
    with pytest.raises(ConstraintError, match=f"hourly_totals: 1 key.* with {fault}"):
        import_tables(store, readings_df, hourly_df, rows.stations(spark, {}))
    assert store.readings.read().isEmpty()


def test_import_rejects_non_empty_store(spark, filled):
    with pytest.raises(ConstraintError, match="not empty"):
        import_tables(
            filled, filled.readings.read(), filled.hourly.read(), filled.stations.read()
        )


def test_raises_on_missing_store_existing_store_and_schema_mismatch(
    spark, store, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileExistsError):
        Store.create(spark, store.folder.path)
    with pytest.raises(ValueError, match="holds struct"):
        store.table(TableSpec(store.stations.spec.name, schemas.FEEDS, ("feed_id",)))


def test_quarantine_stores_invalid_input_unchanged_without_duplicates(spark, store):
    # The truncated response body is synthetic.
    truncated_page = rows.make_page(2, '{"data": {"readi')
    pages_df = rows.pages(
        spark, [rows.make_page(1, rows.body()), truncated_page, truncated_page]
    )
    quarantine_pages(store, pages_df)
    assert collect_sorted(quarantine_pages(store, pages_df)) == [
        (*truncated_page, "json")
    ]

    malformed_row = (1, 1, "A", 0.25, "noon")
    incoming_df = make_incoming_readings(
        spark, [malformed_row, (2, 1, "A", 0.25, "2025-05-01T12:00:00")]
    )
    assert collect_sorted(quarantine_readings(store, incoming_df)) == [
        (*malformed_row, OLD_TIMESTAMP)
    ]

    request_rows = [
        (n, 1, "backfill", "https://feed.invalid", OLD_TIMESTAMP, "2025-3-1", end_date)
        for n, end_date in enumerate(["2025-2-30", "2025-2-28"])
    ]
    requests_df = rows.make_df(spark, schemas.RUN_REQUESTS, request_rows)
    assert collect_sorted(quarantine_requests(store, requests_df)) == request_rows[:1]


def test_bound_parameters_prevent_sql_injection(filled):
    sql = "SELECT local_day(hour_ts) AS day FROM hourly_totals WHERE station_id = :station"
    assert run_sql(filled, sql, {"station": "A' OR '1' = '1"}).isEmpty()
    assert collect_sorted(run_sql(filled, sql, {"station": "A"}))[1] == (MAY_DAY,)
