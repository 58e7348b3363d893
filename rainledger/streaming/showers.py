"""Sessionize readings into showers: a station's positive readings at most 30 minutes apart.

Spark's session windows need a watermark to emit changes, which would drop late readings. Instead,
the showers table holds the state, and each micro-batch is merged into the sessions it affects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    make_dt_interval,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from rainledger.functions.localtime import MICROS_PER_SECOND, slot_number
from rainledger.operators.timeline import preceding_rows_frame, with_run_start
from rainledger.schemas import extend_schema, build_schema
from rainledger.sources.store import Store
from rainledger.sources.table import TableSpec
from rainledger.streaming.sink import start_stream
from rainledger.workspace import staged

SESSION_GAP_SECONDS = 30 * 60

SHOWERS = TableSpec(
    "showers",
    build_schema(
        station_id=StringType(),
        start_ts=TimestampType(),
        last_ts=TimestampType(),
        wet_readings=LongType(),
        total_mm=LongType(),
        is_superseded=BooleanType(),
    ),
    key=("station_id", "start_ts"),
    instant="start_ts",
    period="day",
)
SHOWER_CHANGES = TableSpec(
    "shower_changes", extend_schema(SHOWERS.schema, batch=LongType()), SHOWERS.key
)

_SESSION_GAP_MICROS = SESSION_GAP_SECONDS * MICROS_PER_SECOND


def start_shower_tracking(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``showers``. A late reading can extend a shower or merge two.

    Each micro-batch first overwrites ``shower_changes`` with its changes. A retried micro-batch
    reapplies those same rows instead of merging twice.
    """
    showers_table = store.table(SHOWERS)
    changes_table = store.table(SHOWER_CHANGES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if changes_table.read().filter(col("batch") == batch_id).isEmpty():
            with staged(_build_partial_sessions(batch_df), store.spark) as partial_df:
                merged_df = _merge_sessions(
                    partial_df, find_overlapping_showers(partial_df, showers(store))
                )
                changes_table.replace(merged_df.withColumn("batch", lit(batch_id)))
        showers_table.upsert(changes_table.read().drop("batch"))

    return start_stream(
        store, SHOWERS.name, readings.filter(col("value_mm") > 0), merge_batch, every
    )


def showers(store: Store) -> DataFrame:
    """Return all showers that have not been superseded, including ongoing ones."""
    return (
        store.table(SHOWERS).read().filter(~col("is_superseded")).drop("is_superseded")
    )


def _build_partial_sessions(wet_df: DataFrame) -> DataFrame:
    """Pre-aggregate positive readings into time buckets the length of the session gap.

    Readings in one bucket always belong to the same shower. This leaves at most one row per
    station per half hour, regardless of how many readings the station sends.
    """
    by_slot = wet_df.groupBy(
        "station_id", slot_number("reading_ts", SESSION_GAP_SECONDS).alias("slot")
    )
    return by_slot.agg(
        F.min("reading_ts").alias("start_ts"),
        F.max("reading_ts").alias("last_ts"),
        count("*").alias("wet_readings"),
        F.sum("value_mm").alias("total_mm"),
    ).drop("slot")


def find_overlapping_showers(
    partial_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return existing showers within one session gap of their station's range in ``partial_df``."""
    gap = make_dt_interval(secs=lit(SESSION_GAP_SECONDS))
    bounds = [F.min("start_ts") - gap, F.max("last_ts") + gap]
    # Push the whole batch's time range down to the scan so that it can skip files.
    earliest, latest = partial_df.agg(*map(unix_micros, bounds)).first()
    candidates_df = existing_df.filter(
        (col("last_ts") >= timestamp_micros(lit(earliest).cast("long")))
        & (col("start_ts") <= timestamp_micros(lit(latest).cast("long")))
    )
    overlaps = (col("last_ts") >= col("earliest")) & (col("start_ts") <= col("latest"))
    bounds_df = (
        partial_df.groupBy("station_id")
        .agg(*bounds)
        .toDF("station_id", "earliest", "latest")
    )
    return (
        candidates_df.join(bounds_df, "station_id")
        .filter(overlaps)
        .select(*existing_df.columns)
    )


def _merge_sessions(partial_df: DataFrame, overlapping_df: DataFrame) -> DataFrame:
    """Return the showers created or updated by partial sessions, plus those they supersede."""
    combined_df = partial_df.withColumn("is_new", lit(True)).unionByName(
        overlapping_df.withColumn("is_new", lit(False))
    )
    window = Window.partitionBy("station_id").orderBy("start_ts", "is_new")
    prev_end_ts = F.max("last_ts").over(preceding_rows_frame(window))
    is_same_session = (
        unix_micros("start_ts") - unix_micros(prev_end_ts) <= _SESSION_GAP_MICROS
    )
    sessions_df = with_run_start(
        combined_df, window, "start_ts", is_same_session, "shower_start"
    )

    updated_df = (
        sessions_df.groupBy("station_id", col("shower_start").alias("start_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("wet_readings").alias("wet_readings"),
            F.sum("total_mm").alias("total_mm"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    superseded_df = sessions_df.filter(
        ~col("is_new") & (col("start_ts") != col("shower_start"))
    )
    changes_df = updated_df.unionByName(superseded_df.drop("shower_start"))
    return changes_df.withColumn("is_superseded", ~col("is_new")).drop("is_new")
