"""Maintain the readings table by archiving expired partitions and compacting small files."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    unix_date,
    xxhash64,
)

from rainledger.functions.days import Days
from rainledger.functions.localtime import day_start, local_day, today_at
from rainledger.operators.keyed import find_changed_rows, filter_new_keys
from rainledger.operators.rollups import compute_hourly_values
from rainledger.plans.rollup import upsert_hours
from rainledger.sources.store import ARCHIVE, HOURLY, Store
from rainledger.sources.table import Table
from rainledger.workspace import staged

ROWS_PER_FILE = 20_000_000


class VerificationError(RuntimeError):
    """Raised when copied data does not match its source. The source is left unchanged."""


def archive_expired(store: Store, run_time: datetime, days_kept: int) -> None:
    """Move readings older than the last ``days_kept`` full local days to the archive.

    Hourly totals are recomputed first from both expired and already archived readings, so a reading
    that arrives after its day was archived is added to its hour's total. Nothing is deleted until
    the archive and the hourly totals have been read back and verified.
    """
    if days_kept < 0:
        raise ValueError("days_kept must not be negative")
    retention_cutoff = day_start(lit(today_at(run_time) - timedelta(days=days_kept)))
    expired_df = store.readings.read().filter(col("reading_ts") < retention_cutoff)
    expired_days = Days.touched_by(expired_df, "reading_ts")
    if not expired_days:
        return

    archive = store.table(ARCHIVE)
    archived_df = archive.read(expired_days)
    unarchived_df = filter_new_keys(
        store.readings.read(expired_days), archived_df, ARCHIVE.key
    )
    combined_df = archived_df.unionByName(unarchived_df)
    with staged(compute_hourly_values(combined_df)) as hourly_totals:
        expected_checksum = _checksum(combined_df)
        upsert_hours(store, hourly_totals, run_time, expired_days)
        archive.append(unarchived_df)
        stale_hours = find_changed_rows(
            store.hourly.read(expired_days), hourly_totals, HOURLY.key
        )
        if (
            _checksum(archive.read(expired_days)) != expected_checksum
            or not stale_hours.isEmpty()
        ):
            raise VerificationError(
                "the archive or the hourly totals lack expired readings"
            )
    store.readings.replace(expired_df.limit(0), expired_days)


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> Days:
    """Compact partitions with more files than their row count requires, and return their days.

    The table must be partitioned by day. Other partitions are untouched, and the rows are staged
    and verified before anything is overwritten.
    """
    if not table.spec.instant or table.spec.period != "day":
        raise ValueError(f"{table.spec.name} is not partitioned by day")
    partition_stats = (
        table.file_counts().select(unix_date("local_day"), "rows", "files").collect()
    )
    target_file_counts = {
        day: math.ceil(n_rows / rows_per_file) for day, n_rows, _ in partition_stats
    }
    days = Days(
        frozenset(
            day
            for day, _, n_files in partition_stats
            if n_files > target_file_counts[day]
        )
    )
    if not days:
        return days

    day = unix_date(local_day(table.spec.instant))
    n_files = map_from_arrays(
        lit(list(target_file_counts)), lit(list(target_file_counts.values()))
    )[day]
    source_df = table.read(days)
    with staged(source_df) as staged_df:
        if _checksum(staged_df) != _checksum(source_df):
            raise VerificationError(
                f"the merged rows of {table.spec.name} differ from the stored"
            )
        repartitioned_df = staged_df.repartition(
            day, pmod(xxhash64(*table.spec.key), n_files)
        )
        table.replace(repartitioned_df, days)
    return days


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(20)"))).first())
