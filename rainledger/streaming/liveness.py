"""Detect stations that have stopped reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, TimestampType

from rainledger.functions.localtime import MICROS_PER_MINUTE
from rainledger.schemas import build_schema
from rainledger.sources.store import Store
from rainledger.sources.table import TableSpec
from rainledger.streaming.sink import start_upserts

LIVENESS_TIMEOUT_MINUTES = 6 * 60

LATEST_READINGS = TableSpec(
    "latest_readings",
    build_schema(
        station_id=StringType(),
        last_ts=TimestampType(),
        last_mm=IntegerType(),
        last_wet_ts=TimestampType(),
    ),
    key=("station_id",),
)


def start_latest_readings(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each station's latest reading and last rainfall time. State is one row per station."""
    latest_df = readings.groupBy("station_id").agg(
        F.max("reading_ts").alias("last_ts"),
        max_by("value_mm", "reading_ts").alias("last_mm"),
        F.max(when(col("value_mm") > 0, col("reading_ts"))).alias("last_wet_ts"),
    )
    return start_upserts(store, LATEST_READINGS, latest_df, every)


def get_station_liveness(store: Store) -> DataFrame:
    """Return every known or reporting station with an ``is_silent`` flag.

    A station is flagged if it has no readings or lags the latest reading from any station by more
    than the liveness timeout.
    """
    latest_df = store.table(LATEST_READINGS).read()
    max_ts = latest_df.agg(F.max("last_ts")).scalar()
    lag = unix_micros(max_ts) - unix_micros("last_ts")
    is_silent = col("last_ts").isNull() | (
        lag > LIVENESS_TIMEOUT_MINUTES * MICROS_PER_MINUTE
    )
    stations_df = latest_df.join(
        store.stations.read().select("station_id"), "station_id", "full_outer"
    )
    return stations_df.withColumn("is_silent", is_silent)
