"""Load readings and station listings delivered as batches of flat rows.

One invalid row rejects its entire batch. Rejected batches are recorded in ``rejected_batches``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rainledger.functions.amounts import round_to_whole_mm
from rainledger.operators.deliveries import (
    ARRIVAL_ORDER,
    validate_readings,
    validate_stations,
    rejected_batches,
)
from rainledger.operators.keyed import (
    DeliveryScope,
    find_changed_rows,
    incoming,
    last_per_key,
)
from rainledger.operators.rollups import compute_hourly_values
from rainledger.plans.ingest import insert_new_readings, insert_new_stations
from rainledger.plans.rollup import upsert_hours
from rainledger.sources.store import HOURLY, READINGS, REJECTED_BATCHES, STATIONS, Store
from rainledger.sources.table import TableSpec
from rainledger.workspace import materialize, staged


@contextmanager
def _stage_accepted_batches(
    store: Store, target: TableSpec, checked: DataFrame
) -> Iterator[DataFrame]:
    """Record the rejected batches and yield the rows of the accepted ones."""
    with staged(rejected_batches(checked)) as rejected_df:
        rejection_records = rejected_df.withColumn("table_name", lit(target.name))
        store.table(REJECTED_BATCHES).insert_new(rejection_records)
        yield checked.join(rejected_df, "batch_id", "left_anti")


@contextmanager
def _stage_accepted_readings(store: Store, delivered: DataFrame) -> Iterator[DataFrame]:
    validated_df = validate_readings(delivered).drop("time_text", "received_at")
    with (
        staged(validated_df) as staged_df,
        _stage_accepted_batches(store, READINGS, staged_df) as readings,
    ):
        yield readings


def load_readings(store: Store, delivered: DataFrame, run_time: datetime) -> None:
    """Insert readings with a new (station, timestamp) key, keeping the earliest delivery."""
    with _stage_accepted_readings(store, delivered) as readings:
        insert_new_readings(store, readings, ARRIVAL_ORDER, run_time)


def load_stations(store: Store, delivered: DataFrame, run_time: datetime) -> None:
    """Insert stations with a new id. Later name and location changes are ignored."""
    with _stage_accepted_batches(
        store, STATIONS, validate_stations(delivered)
    ) as stations:
        insert_new_stations(store, stations, ARRIVAL_ORDER, run_time)


def load_late_readings(
    store: Store, delivered: DataFrame, run_time: datetime
) -> DataFrame:
    """Load late readings of any age, re-aggregate their days and return the changed hourly totals.

    The affected days are derived from all accepted rows, not just the new ones, so a retry after
    a failure between the two writes still corrects the hourly totals.
    """
    with _stage_accepted_readings(store, delivered) as readings:
        affected_days = insert_new_readings(store, readings, ARRIVAL_ORDER, run_time)
    hourly_totals = compute_hourly_values(store.readings.read(affected_days))
    changes = materialize(
        find_changed_rows(store.hourly.read(affected_days), hourly_totals, HOURLY.key)
    )
    upsert_hours(store, changes, run_time)
    return changes.select(*HOURLY.key, "old_mm", col("value_mm").alias("new_mm"))


def correct_readings(
    store: Store, delivered: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the latest delivered value for each key and return the readings that changed."""
    with (
        _stage_accepted_readings(store, delivered) as readings,
        DeliveryScope.of(readings, "reading_ts") as scope,
    ):
        latest_readings = last_per_key(readings, READINGS.key, ARRIVAL_ORDER).select(
            *READINGS.key,
            round_to_whole_mm(col("value_mm")).alias("value_mm"),
            "row_id",
        )
        existing_readings = scope.narrow(store.readings.read(scope.days))
        changes = materialize(
            find_changed_rows(existing_readings, latest_readings, READINGS.key)
        )
    updates = changes.withColumn("extraction_ts", lit(run_time))
    store.readings.upsert(updates, {"value_mm": incoming("value_mm")})
    return changes.select(
        *READINGS.key, "old_mm", col("value_mm").alias("new_mm"), "row_id"
    )
