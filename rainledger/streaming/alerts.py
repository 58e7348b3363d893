"""Evaluate alerts as readings arrive, without waiting for the next daily run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from rainledger.functions.localtime import day_start, local_day, local_month
from rainledger.operators.alerts import exceeds_average, with_locations
from rainledger.operators.rollups import aggregate_monthly, with_prior_years_mean
from rainledger.schemas import build_schema
from rainledger.sources.store import Store
from rainledger.sources.table import TableSpec
from rainledger.streaming.sink import start_upserts
from rainledger.workspace import materialize

LIVE_ALERTS = TableSpec(
    "live_alerts",
    build_schema(
        station_id=StringType(),
        month_ts=TimestampType(),
        location=StringType(),
        total_value=LongType(),
        avg_value=DecimalType(23, 2),
        is_open=BooleanType(),
    ),
    key=("station_id", "month_ts"),
    instant="month_ts",
)


def start_live_alerts(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that compares each station's monthly total with its prior years' average.

    Spark's state is one sum per station and month. History and station names are read from the
    store once, at startup. An alert is closed if later readings invalidate it.
    """
    history_df = materialize(aggregate_monthly(store.hourly.read()))
    stations_df = store.stations.read()

    def evaluate_alerts(updates_df: DataFrame) -> DataFrame:
        baseline_df = history_df.join(updates_df, "station_id", "left_semi")
        avg_df = with_prior_years_mean(
            updates_df.unionByName(baseline_df, allowMissingColumns=True)
        )
        enriched_df = with_locations(
            avg_df.dropna(subset=["total_value", "avg_value"]), stations_df
        )
        alert_cols = {
            "month_ts": day_start("month_start"),
            "is_open": exceeds_average(),
        }
        return enriched_df.withColumns(alert_cols)

    by_month = readings.groupBy(
        "station_id", local_month("reading_ts").alias("month_start")
    )
    totals_df = by_month.agg(F.sum("value_mm").alias("total_value"))
    return start_upserts(store, LIVE_ALERTS, totals_df, every, finish=evaluate_alerts)


def get_active_alerts(store: Store) -> DataFrame:
    """Return the station-months whose totals currently exceed their average."""
    alerts_df = store.table(LIVE_ALERTS).read().filter("is_open")
    month = local_day("month_ts").alias("month_start")
    return alerts_df.select("station_id", month, "location", "total_value", "avg_value")
