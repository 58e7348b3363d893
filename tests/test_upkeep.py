"""Tests that archiving and compaction neither lose nor duplicate readings."""

import pytest

from rainledger.plans.upkeep import VerificationError, archive_expired, compact
from rainledger.queries import jobs
from rainledger.sources.dataset import Dataset
from rainledger.sources.store import ARCHIVE, Store
from rainledger.sources.table import Table
from tests import rows
from tests.failures import interrupted
from tests.rows import RUN_TIME, collect_sorted, add_old_timestamp

OLD = [("A", "2025-05-06 23:00", 5), ("A", "2025-05-06 23:59:59", -1)]
RECENT_READINGS = [("A", "2025-05-07 00:00", 7)]


@pytest.fixture
def aged(spark, tmp_path) -> Store:
    """Return a store with two expired readings (snapshot and appended) and a stale hourly total."""
    export_dir = rows.write_dataset(
        tmp_path / "export",
        gauge_readings=add_old_timestamp(OLD[:1] + RECENT_READINGS),
        hourly_totals=add_old_timestamp([("A", "2025-05-06 23:00", 99)]),
    )
    store = Store.create(spark, str(tmp_path / "store"), export_dir)
    store.readings.append(rows.readings(spark, OLD[1:]))
    return store


def test_archiving_recovers_from_failure_after_each_write_and_includes_late_readings(
    spark, aged
):
    write_steps = {
        "upsert": "hourly_totals",
        "append": ARCHIVE.name,
        "replace": "gauge_readings",
    }
    for step in write_steps.items():
        with interrupted(Table, *step, after_write=True):
            archive_expired(aged, RUN_TIME, days_kept=30)
    late_readings = [("A", "2025-05-06 23:30", 10)]
    aged.readings.insert_new(rows.readings(spark, late_readings))
    archive_expired(aged, RUN_TIME, days_kept=30)

    assert collect_sorted(aged.readings.read()) == add_old_timestamp(RECENT_READINGS)
    assert collect_sorted(aged.table(ARCHIVE).read()) == sorted(
        add_old_timestamp(OLD + late_readings)
    )
    assert collect_sorted(aged.hourly.read(), "value_mm") == [(14,)]


def test_readings_are_retained_when_archive_verification_fails(aged, monkeypatch):
    monkeypatch.setattr(Table, "append", lambda table, df: None)
    with pytest.raises(VerificationError):
        archive_expired(aged, RUN_TIME, days_kept=30)
    assert collect_sorted(aged.readings.read()) == add_old_timestamp(
        OLD + RECENT_READINGS
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    for reading in OLD + RECENT_READINGS:
        store.readings.append(rows.readings(spark, [reading]))
    (untouched_file,) = tmp_path.rglob("*=2025-05-07/*.parquet")
    assert len(compact(store.readings)) == 1
    files = set(tmp_path.rglob("*.parquet"))
    assert len(files) == 2 and untouched_file in files
    assert not compact(store.readings)
    assert set(tmp_path.rglob("*.parquet")) == files
    assert collect_sorted(store.readings.read()) == add_old_timestamp(
        OLD + RECENT_READINGS
    )


def test_compaction_merges_per_load_files_into_one_per_day(spark, awkward_dir):
    days = jobs.store_compaction(spark, awkward_dir).collect()
    assert (
        sum(day.readings for day in days)
        == Dataset(spark, awkward_dir).readings.count()
    )
    assert all(day.files_before >= day.loads and day.files_after == 1 for day in days)
    assert max(day.loads for day in days) > 1
