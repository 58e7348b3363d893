"""Storage for all tables maintained by the jobs, under one root directory."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import SparkSession

from rainledger import schemas
from rainledger.folders import Folder
from rainledger.sources.dataset import Dataset
from rainledger.sources.table import VersionedTable, Table, TableSpec, ensure_table

# Readings are ingested and aggregated by day, so jobs read and overwrite daily partitions.
READINGS = TableSpec(
    "gauge_readings",
    schemas.GAUGE_READINGS,
    ("station_id", "reading_ts"),
    "reading_ts",
    "day",
)
ARCHIVE = replace(READINGS, name="readings_archive")
HOURLY = TableSpec(
    "hourly_totals", schemas.HOURLY_TOTALS, ("station_id", "hour_ts"), "hour_ts", "day"
)
STATIONS = TableSpec("stations", schemas.STATIONS, ("station_id",))
BASELINE = TableSpec("monthly_baseline", schemas.BASELINE, ("station_id", "month_no"))
OUTBOX = TableSpec("outbox", schemas.OUTBOX, ("checked_day",))
RUN_LOG = TableSpec("run_log", schemas.RUN_LOG, ("run_kind", "run_time", "feed_date"))

# Rejected input is recorded in these tables so that nothing is silently dropped.
FETCH_FAILURES = TableSpec("fetch_failures", schemas.FETCH_FAILURES, ("pull_id",))
REJECTED_PULLS = TableSpec("rejected_pulls", schemas.REJECTED_PULLS, ("pull_id",))
REJECTED_BATCHES = TableSpec(
    "rejected_batches", schemas.REJECTED_BATCHES, ("table_name", "batch_id")
)
SKIPPED_PAGES = TableSpec("skipped_pages", schemas.SKIPPED_PAGES, ("page_id",))
QUARANTINED_PAGES = TableSpec(
    "quarantined_pages", schemas.QUARANTINED_PAGES, ("page_id",)
)
QUARANTINED_READINGS = TableSpec(
    "quarantined_readings", schemas.INCOMING_READINGS, ("row_id",)
)
QUARANTINED_STATIONS = TableSpec(
    "quarantined_stations", schemas.INCOMING_STATIONS, ("row_id",)
)
UNREADABLE_REQUESTS = TableSpec(
    "unreadable_requests", schemas.RUN_REQUESTS, ("request_id",)
)

_SNAPSHOT_FILE = "_snapshot"


class Store:
    """Handle to an existing store. Use :meth:`create` to initialize a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        snapshot_path = self.folder.read_note(_SNAPSHOT_FILE)
        if snapshot_path is None:
            raise FileNotFoundError(f"no store has been created at {path}")
        self._snapshot = Dataset(spark, snapshot_path) if snapshot_path else None

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, snapshot_path: str | None = None
    ) -> Store:
        """Create an empty store, or one backed by the tables at ``snapshot_path``.

        The snapshot is read in place, so it must not be moved or modified afterwards.
        """
        folder = Folder(spark, path)
        if folder.read_note(_SNAPSHOT_FILE) is not None:
            raise FileExistsError(f"there is a store at {path} already")
        for spec in (READINGS, HOURLY, STATIONS):
            ensure_table(folder, spec)
        snapshot_uri = Folder(spark, snapshot_path).qualified() if snapshot_path else ""
        folder.write_note(_SNAPSHOT_FILE, snapshot_uri)
        return cls(spark, path)

    @cached_property
    def readings(self) -> Table:
        """One row per station and timestamp, in whole mm. The first write wins."""
        return self._core_table(READINGS)

    @cached_property
    def hourly(self) -> Table:
        """One row per station and local hour. The latest rollup overwrites earlier values."""
        return self._core_table(HOURLY)

    @cached_property
    def stations(self) -> Table:
        """One row per station. The first write wins."""
        return self._core_table(STATIONS)

    @cached_property
    def baseline(self) -> VersionedTable:
        """Average total per station and calendar month. Empty until the first refresh."""
        return VersionedTable(self.folder, BASELINE)

    def table(self, spec: TableSpec) -> Table:
        """Return an auxiliary table, such as the outbox or a quarantine table."""
        return Table(self.folder, spec)

    def _core_table(self, spec: TableSpec) -> Table:
        snapshot = (
            self._snapshot.read(spec.name, spec.schema) if self._snapshot else None
        )
        return Table(self.folder, spec, snapshot)
