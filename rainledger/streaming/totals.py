"""Streaming rainfall totals by clock hour and over sliding windows for cloudburst detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from rainledger.functions.localtime import slot_number
from rainledger.operators.keyed import DeliveryScope, incoming, stored
from rainledger.operators.rollups import aggregate_hourly
from rainledger.schemas import build_schema
from rainledger.sources.store import Store
from rainledger.sources.table import TableSpec
from rainledger.streaming.sink import start_stream
from rainledger.workspace import staged

CLOUDBURST_MM = 20

_QUARTER_SECONDS = 15 * 60
_QUARTERS_PER_WINDOW = 4

LIVE_HOURS = TableSpec(
    "live_hours",
    build_schema(
        station_id=StringType(),
        hour_ts=TimestampType(),
        total_mm=LongType(),
        readings=LongType(),
        last_batch=LongType(),
    ),
    key=("station_id", "hour_ts"),
    instant="hour_ts",
    period="day",
)

WET_QUARTERS = TableSpec(
    "wet_quarter_hours",
    build_schema(
        station_id=StringType(),
        quarter_ts=TimestampType(),
        total_mm=LongType(),
        peak_mm=IntegerType(),
        last_batch=LongType(),
    ),
    key=("station_id", "quarter_ts"),
    instant="quarter_ts",
    period="day",
)

CLOUDBURSTS = TableSpec(
    "cloudburst_warnings",
    build_schema(
        station_id=StringType(),
        window_start=TimestampType(),
        total_mm=LongType(),
        peak_mm=IntegerType(),
    ),
    key=("station_id", "window_start"),
    instant="window_start",
    period="day",
)


def start_hourly_totals(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that adds each micro-batch's hourly totals to ``live_hours``.

    Without a watermark, Spark's state store would have to retain every station-hour, so the table
    holds the state instead. Each row records the last micro-batch applied to it, so a retried
    micro-batch is not double-counted.
    """
    table = store.table(LIVE_HOURS)
    on_match = _build_idempotent_sum_rules("total_mm", "readings")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(aggregate_hourly(batch_df), store.spark) as totals_df:
            table.upsert(totals_df.withColumn("last_batch", lit(batch_id)), on_match)

    return start_stream(store, LIVE_HOURS.name, readings, upsert_batch, every)


def live_hours(store: Store) -> DataFrame:
    """Return the current hourly totals."""
    return store.table(LIVE_HOURS).read().drop("last_batch")


def start_cloudburst_warnings(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes windows reaching ``CLOUDBURST_MM`` to ``cloudburst_warnings``.

    Windows are one hour long and slide every 15 minutes. Spark holds no state: quarter-hour totals
    are accumulated in a table, and each micro-batch recomputes the windows it affects. Totals only
    increase, so warnings are never retracted.
    """
    quarters_table = store.table(WET_QUARTERS)
    warnings_table = store.table(CLOUDBURSTS)
    peak = greatest(stored("peak_mm"), incoming("peak_mm"))
    on_match = _build_idempotent_sum_rules("total_mm") | {"peak_mm": peak}
    quarter_ts = timestamp_seconds(
        slot_number("reading_ts", _QUARTER_SECONDS) * _QUARTER_SECONDS
    )
    max_offset = _QUARTERS_PER_WINDOW - 1

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy("station_id", quarter_ts.alias("quarter_ts")).agg(
            F.sum("value_mm").alias("total_mm"), F.max("value_mm").alias("peak_mm")
        )
        with staged(totals_df, store.spark) as updates_df:
            quarters_table.upsert(
                updates_df.withColumn("last_batch", lit(batch_id)), on_match
            )
            with DeliveryScope.of(
                _explode_quarter_offsets(
                    updates_df, -max_offset, max_offset, "near_ts"
                ),
                "near_ts",
            ) as scope:
                nearby_df = quarters_table.read(scope.days).withColumn(
                    "near_ts", col("quarter_ts")
                )
                affected_df = _explode_quarter_offsets(
                    updates_df, -max_offset, 0, "window_start"
                )
                windows_df = (
                    _explode_quarter_offsets(
                        scope.narrow(nearby_df), -max_offset, 0, "window_start"
                    )
                    .join(affected_df, list(CLOUDBURSTS.key), "left_semi")
                    .groupBy(*CLOUDBURSTS.key)
                    .agg(
                        F.sum("total_mm").alias("total_mm"),
                        F.max("peak_mm").alias("peak_mm"),
                    )
                )
                cloudbursts_df = windows_df.filter(col("total_mm") >= CLOUDBURST_MM)
                warnings_table.upsert(cloudbursts_df, days=scope.days)

    return start_stream(
        store,
        CLOUDBURSTS.name,
        readings.filter(col("value_mm") > 0),
        upsert_batch,
        every,
    )


def _build_idempotent_sum_rules(*sum_cols: str) -> dict[str, Column]:
    """Build upsert rules that increment ``sum_cols`` unless the micro-batch was already applied."""
    is_new_batch = incoming("last_batch") > stored("last_batch")
    rules = {
        name: stored(name) + when(is_new_batch, incoming(name)).otherwise(0)
        for name in sum_cols
    }
    return rules | {"last_batch": incoming("last_batch")}


def _explode_quarter_offsets(
    df: DataFrame, start: int, end: int, output_col: str
) -> DataFrame:
    """Explode each row over the quarter-hour offsets from ``start`` to ``end``, inclusive.

    ``output_col`` holds ``quarter_ts`` shifted by the offset.
    """
    offsets = lit([offset * _QUARTER_SECONDS for offset in range(start, end + 1)])
    shifted_ts = timestamp_seconds(unix_seconds("quarter_ts") + col(output_col))
    return df.withColumn(output_col, explode(offsets)).withColumn(
        output_col, shifted_ts
    )
