"""Keyed Parquet tables, written with Spark's append and dynamic partition overwrite.

A table supports one writer at a time. Writes take effect when their Spark job commits and are
idempotent, so any failure can be recovered from by rerunning the job.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    input_file_name,
    lit,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rainledger.folders import Folder
from rainledger.functions.days import Days, day_number
from rainledger.functions.localtime import local_day, month_start, today_at
from rainledger.operators.keyed import (
    DeliveryScope,
    first_per_key,
    incoming,
    filter_new_keys,
    upsert_rows,
)

_SCHEMA_FILE = "_schema"
_COMPLETION_MARKER = "_complete"
_VERSION_COL = "edition"
_PERIOD_COL = "period_start"
_EXTENT_COL = "extent"
_FULL = "full"
_ADDED = "added"
_HISTORY = "history"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    A time series table also sets ``instant``, the timestamp column in its key, and is partitioned
    by that column's local day or month, according to ``period``.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    instant: str | None = None
    period: Literal["day", "month"] = "month"


def ensure_table(parent: Folder, spec: TableSpec) -> Folder:
    """Create an empty table and record its schema, or validate the schema of an existing one."""
    folder = parent / spec.name
    expected_schema = spec.schema.simpleString()
    if spec.instant:
        expected_schema += f" by {spec.period}"
    stored_schema = folder.read_note(_SCHEMA_FILE)
    if stored_schema is None:
        folder.write_note(_SCHEMA_FILE, expected_schema)
    elif stored_schema != expected_schema:
        raise ValueError(f"{folder.path} holds {stored_schema}, not {expected_schema}")
    return folder


class Table:
    """A table stored in ``parent / spec.name``, created if it does not exist.

    A table can be based on a ``snapshot``: existing rows that are read in place, never copied in
    full and never modified. Rows appended on top of it are stored under ``extent=added``. Once an
    upsert has rewritten a period, all of that period's rows are stored under ``extent=full``. A
    table without a snapshot has only full periods. Imported history is treated like a snapshot and
    partitioned by month under ``extent=history``, to avoid one file per day for years of data.
    """

    def __init__(
        self, parent: Folder, spec: TableSpec, snapshot: DataFrame | None = None
    ):
        self.spec = spec
        self.folder = ensure_table(parent, spec)
        self._snapshot = snapshot

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current rows, optionally filtering a time series to ``days``.

        Files are listed only for the requested partitions.
        """
        partitions = self._periods(_ADDED) | self._periods(_FULL)
        if days is not None:
            requested = self._whole_periods(days).numbers
            partitions = {
                start: folder
                for start, folder in partitions.items()
                if start in requested
            }
        df = self._stored_rows(partitions.values())
        if (base_df := self._inherited(days)) is not None:
            df = df.unionByName(base_df.filter(self._is_in_snapshot_period(days)))
        return df if days is None else df.filter(days.hold_instant(self.spec.instant))

    def file_counts(self) -> DataFrame:
        """Count the ``rows`` and ``files`` that jobs have written for each ``local_day``."""
        df = self._stored_rows((self._periods(_ADDED) | self._periods(_FULL)).values())
        day = local_day(self.spec.instant).alias("local_day")
        by_day = df.select(day, input_file_name().alias("file")).groupBy("local_day")
        return by_day.agg(
            count("*").alias("rows"), count_distinct("file").alias("files")
        )

    def import_history(self, df: DataFrame) -> None:
        """Bulk load new time series keys, partitioned by month unless a job has already written."""
        if self._periods(_ADDED) or self._periods(_FULL):
            self.insert_new(df)
            return
        month = month_start(local_day(self.spec.instant))
        new_df = self._placed(
            filter_new_keys(df, self.read(), self.spec.key), lit(_HISTORY)
        )
        self._save(
            new_df.withColumn(_PERIOD_COL, month).hint("rebalance", _PERIOD_COL),
            "append",
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows whose keys are known to be new. Rebalance by default to avoid small files."""
        extent = when(self._is_in_snapshot_period(), _ADDED).otherwise(_FULL)
        self._save(
            self._placed(self._rebalanced(df) if rebalance else df, extent), "append"
        )

    @contextmanager
    def new_rows(
        self, df: DataFrame, order_by: Sequence[str] = ()
    ) -> Iterator[tuple[DataFrame, Days | None]]:
        """Yield what :meth:`insert_new` would append and return, valid until the context exits."""
        key = self.spec.key
        deduped_df = (
            first_per_key(df, key, order_by)
            if order_by
            else df.dropDuplicates(list(key))
        )
        if not self.spec.instant:
            yield filter_new_keys(deduped_df, self.read(), key), None
            return
        with DeliveryScope.of(df, self.spec.instant) as scope:
            existing_df = scope.narrow(self.read(scope.days))
            yield filter_new_keys(deduped_df, existing_df, key), scope.days

    def insert_new(self, df: DataFrame, order_by: Sequence[str] = ()) -> Days | None:
        """Insert the first row by ``order_by`` for each new key, leaving existing rows unchanged.

        Without ``order_by``, rows that share a key must be exact duplicates. For a time series,
        return every day present in ``df``, whether or not its rows were new.
        """
        with self.new_rows(df, order_by) as (new_df, days):
            self.append(new_df)
            return days

    def replace(self, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the whole table, or the given ``days`` of a day-partitioned table, with ``df``.

        Each partition of ``df`` writes its own files. Dynamic overwrite only replaces partitions
        that receive a row, so a partition is cleared by writing an all-null row that readers skip.
        """
        null_row = _create_null_row(self.folder.spark, self.spec.schema)
        output_df = self._placed(df, lit(_FULL))
        if not self.spec.instant:
            self._save(
                output_df.unionByName(null_row.withColumn(_EXTENT_COL, lit(_FULL))),
                "overwrite",
            )
            return
        input_days = Days.touched_by(df, self.spec.instant)
        if self.spec.period != "day" or days is None or input_days - days:
            raise ValueError(
                f"{self.spec.name} can only be replaced in whole, stated days"
            )
        superseded_days = days.numbers & set(self._periods(_ADDED))
        days_to_clear = {_FULL: (days - input_days).numbers, _ADDED: superseded_days}

        def build_placeholder_rows(extent: str) -> DataFrame:
            day_numbers = lit(sorted(days_to_clear[extent])).cast("array<int>")
            periods = explode(transform(day_numbers, date_from_unix_date))
            return null_row.withColumn(_EXTENT_COL, lit(extent)).withColumn(
                _PERIOD_COL, periods
            )

        self._save(output_df.unionByName(build_placeholder_rows(_FULL)), "overwrite")
        if superseded_days:
            self._save(build_placeholder_rows(_ADDED), "overwrite")

    def upsert(
        self,
        df: DataFrame,
        on_match: Mapping[str, Column] | None = None,
        days: Days | None = None,
    ) -> None:
        """Insert new keys and update existing ones, rewriting only the affected partitions.

        ``on_match`` gives the update expressions for a matched row; by default the incoming row
        replaces it. Passing ``days``, which must cover all of ``df``, avoids an extra scan.
        """
        if days is not None:
            # An out-of-range row would overwrite the entire partition it belongs to.
            range_error = raise_error(
                f"a row for {self.spec.name} lies outside the days given"
            )
            df = df.filter(
                when(days.hold_instant(self.spec.instant), True).otherwise(range_error)
            )
        elif self.spec.instant:
            days = Days.touched_by(df, self.spec.instant)
        if on_match is None:
            on_match = {name: incoming(name) for name in self.spec.schema.names}
        merged_df = upsert_rows(self.read(days), df, self.spec.key, on_match)
        # The remaining days of a rewritten month bypass the join and are copied unchanged.
        if days and (other_days := self._whole_periods(days) - days):
            merged_df = merged_df.unionByName(self.read(other_days))
        self._save(self._placed(self._rebalanced(merged_df), lit(_FULL)), "overwrite")

    def _stored_rows(self, folders: Collection[Folder]) -> DataFrame:
        df = _read_folders(self.folder.spark, self.spec.schema, folders)
        return df.filter(col(self.spec.key[0]).isNotNull())

    def _inherited(self, days: Days | None) -> DataFrame | None:
        """Return the snapshot plus the imported history for the months of ``days``, if any."""
        months = self._periods(_HISTORY)
        if days is not None:
            requested = days.whole_months().numbers
            months = {
                start: folder for start, folder in months.items() if start in requested
            }
        if not months:
            return self._snapshot
        history_df = self._stored_rows(months.values())
        return (
            history_df
            if self._snapshot is None
            else history_df.unionByName(self._snapshot)
        )

    def _whole_periods(self, days: Days) -> Days:
        return days.whole_months() if self.spec.period == "month" else days

    def _periods(self, extent: str) -> dict[int | None, Folder]:
        """Return an extent's folders keyed by period start day, or by None if not a time series."""
        parent = self.folder / f"{_EXTENT_COL}={extent}"
        if not self.spec.instant:
            return {None: parent} if parent.exists() else {}
        period_starts = parent.partition_values(_PERIOD_COL)
        return {
            day_number(start): parent / f"{_PERIOD_COL}={start}"
            for start in period_starts
        }

    def _is_in_snapshot_period(self, days: Days | None = None) -> Column:
        """Return whether the snapshot still applies to a row's period, for rows within ``days``."""
        if self._snapshot is None and not self._periods(_HISTORY):
            return lit(False)
        full_partitions = self._periods(_FULL)
        if not self.spec.instant:
            return lit(not full_partitions)
        rewritten_days = self._whole_periods(Days(frozenset(full_partitions)))
        if days is None:
            return ~rewritten_days.hold_instant(self.spec.instant)
        return (days - rewritten_days).hold_instant(self.spec.instant)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by day, so a small day gets one file and a large one is split across tasks."""
        if not self.spec.instant:
            return df
        dated_df = df.select(
            *self.spec.schema.names, local_day(self.spec.instant).alias("_day")
        )
        return dated_df.hint("rebalance", "_day")

    def _placed(self, df: DataFrame, extent: Column) -> DataFrame:
        """Conform ``df`` to the table schema and add the partition columns."""
        partition_cols = {_EXTENT_COL: extent}
        if self.spec.instant:
            day = local_day(self.spec.instant)
            partition_cols[_PERIOD_COL] = (
                month_start(day) if self.spec.period == "month" else day
            )
        return (
            df.select(*self.spec.schema.names)
            .to(self.spec.schema)
            .withColumns(partition_cols)
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        partition_cols = (
            [_EXTENT_COL, _PERIOD_COL] if self.spec.instant else [_EXTENT_COL]
        )
        (
            df.sortWithinPartitions(*partition_cols, *self.spec.key)
            .write.partitionBy(*partition_cols)
            .option("partitionOverwriteMode", "dynamic")
            # Use a unique staging folder to avoid committing files left behind by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .parquet(self.folder.path, mode=mode)
        )


class VersionedTable:
    """A table that is always replaced in full, with each version in its own timestamped folder.

    Readers never see a partially written version, and a rerun can still read the same version as
    the original run.
    """

    def __init__(self, parent: Folder, spec: TableSpec):
        self.spec = spec
        self.folder = parent / spec.name

    def replace(
        self, df: DataFrame, run_time: datetime, as_of: date | None = None
    ) -> None:
        """Publish ``df`` as a new version timestamped with ``run_time``.

        It is recorded as covering the months before that of ``as_of`` (default: the run date).
        """
        sequence = len(self.folder.partition_values(_VERSION_COL))
        version = (
            self.folder
            / f"{_VERSION_COL}={_format_sortable_timestamp(run_time)}-{sequence:06}"
        )
        df.select(*self.spec.schema.names).write.parquet(version.path)
        version.write_note(
            _COMPLETION_MARKER, (as_of or today_at(run_time)).replace(day=1).isoformat()
        )

    def exists(
        self, before: datetime | None = None, without: date | None = None
    ) -> bool:
        """Return whether :meth:`read` would find a matching version."""
        return self._latest(before, without) is not None

    def read(
        self, before: datetime | None = None, without: date | None = None
    ) -> DataFrame:
        """Read the latest matching version, or return an empty DataFrame if there is none.

        ``before`` requires a version timestamped earlier than that time. ``without`` requires one
        whose coverage ends before that date.
        """
        version = self._latest(before, without)
        return _read_folders(
            self.folder.spark, self.spec.schema, [version] if version else []
        )

    def _latest(self, before: datetime | None, without: date | None) -> Folder | None:
        for name in sorted(self.folder.partition_values(_VERSION_COL), reverse=True):
            version = self.folder / f"{_VERSION_COL}={name}"
            coverage_end = version.read_note(_COMPLETION_MARKER)
            if coverage_end is None or (
                before is not None and name >= _format_sortable_timestamp(before)
            ):
                continue
            if without is None or coverage_end <= without.isoformat():
                return version
        return None


def _read_folders(
    spark: SparkSession, schema: StructType, folders: Collection[Folder]
) -> DataFrame:
    if folders:
        return spark.read.schema(schema).parquet(*(folder.path for folder in folders))
    return _create_null_row(spark, schema).limit(0)


def _create_null_row(spark: SparkSession, schema: StructType) -> DataFrame:
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(lit(None).cast(schema).alias("row")).select("row.*")


def _format_sortable_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
