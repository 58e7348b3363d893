"""Rainfall intensity and duration: accumulations, events, peaks, spells and soil wetness.

A station has at most one hourly row per hour, so a window partition over its hourly or daily rows
is bounded by the date range, regardless of network size. Raw readings have no such bound and are
also partitioned by time block.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    inline,
    lag,
    lit,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from rainledger.functions.localtime import MICROS_PER_MINUTE, SECONDS_PER_HOUR
from rainledger.operators.rollups import aggregate_daily, clamp_negative_values
from rainledger.operators.timeline import with_time_block, with_run_start


def rolling_accumulations(
    hourly: DataFrame, window_hours: Sequence[int] = (3, 24, 72)
) -> DataFrame:
    """Return each station's trailing rainfall sums over ``window_hours`` for every hourly row.

    Each sum is the difference of two running sums, because Spark would recompute a sliding frame
    for every row.
    """
    station_window = Window.partitionBy("station_id").orderBy("second")

    def running_sum(hours_ago: int) -> Column:
        frame = station_window.rangeBetween(
            Window.unboundedPreceding, -hours_ago * SECONDS_PER_HOUR
        )
        return coalesce(F.sum("value_mm").over(frame), lit(0))

    cumulative_df = hourly.withColumn("second", unix_seconds("hour_ts")).withColumn(
        "so_far", running_sum(0)
    )
    sums = (
        (col("so_far") - running_sum(hours)).alias(f"sum_{hours}h_mm")
        for hours in window_hours
    )
    return cumulative_df.select("station_id", "hour_ts", *sums)


def rain_events(hourly: DataFrame, dry_hours_between: int = 6) -> DataFrame:
    """Sessionize each station's wet hours into events at least ``dry_hours_between`` apart."""
    hour_end = timestamp_seconds(unix_seconds("hour_ts") + SECONDS_PER_HOUR)
    station_window = Window.partitionBy("station_id").orderBy("hour_ts")
    dry_seconds = unix_seconds("hour_ts") - unix_seconds(
        lag(hour_end).over(station_window)
    )
    wet_hours_df = hourly.filter(col("value_mm") > 0).withColumn(
        "dry_hours", floor(dry_seconds / SECONDS_PER_HOUR)
    )
    is_same_event = col("dry_hours") < dry_hours_between
    return (
        with_run_start(
            wet_hours_df, station_window, "hour_ts", is_same_event, "start_ts"
        )
        .groupBy("station_id", "start_ts")
        .agg(
            F.max(hour_end).alias("end_ts"),
            count("*").alias("wet_hours"),
            F.sum("value_mm").alias("total_mm"),
            F.max("value_mm").alias("peak_mm"),
            min_by("dry_hours", "hour_ts").alias("dry_hours_before"),
        )
    )


def peak_intensity(
    readings: DataFrame, durations_min: Sequence[int] = (15, 60, 360, 1440)
) -> DataFrame:
    """Return the peak sliding-window rainfall per station and duration, and its earliest end time.

    Each positive reading adds a delta at its timestamp and subtracts it one duration later. Rain
    depth is the running sum of those deltas, computed within one-hour blocks and then across them.
    """
    wet_readings_df = readings.filter(col("value_mm") > 0).select(
        "station_id", "reading_ts", "value_mm"
    )
    # Add a zero delta at each station's first reading so stations without rain still get a peak.
    zero_deltas_df = readings.groupBy("station_id").agg(F.min("reading_ts"), lit(0))
    duration_micros = col("duration_min").cast("long") * MICROS_PER_MINUTE
    expires_at = timestamp_micros(unix_micros("reading_ts") + duration_micros)
    delta_pair = array(
        struct(col("reading_ts").alias("at"), col("value_mm").alias("step")),
        struct(expires_at.alias("at"), (-col("value_mm")).alias("step")),
    )
    series_keys = ["station_id", "duration_min"]
    deltas_df = (
        wet_readings_df.union(zero_deltas_df)
        .withColumn("duration_min", explode(lit(list(durations_min))))
        .select(*series_keys, inline(delta_pair))
    )

    peak_aggs = [
        F.max("depth").alias("depth"),
        min_by("at", struct(-col("depth"), "at")).alias("at"),
    ]
    blocks_df = (
        with_time_block(deltas_df, "at")
        .withColumn(
            "depth",
            F.sum("step").over(Window.partitionBy(*series_keys, "block").orderBy("at")),
        )
        .groupBy(*series_keys, "block")
        .agg(F.sum("step").alias("net"), *peak_aggs)
    )
    prior_blocks_sum = F.sum("net").over(
        Window.partitionBy(*series_keys).orderBy("block")
    ) - col("net")
    peaks_df = (
        blocks_df.withColumn("depth", col("depth") + prior_blocks_sum)
        .groupBy(*series_keys)
        .agg(*peak_aggs)
    )
    return peaks_df.withColumnsRenamed({"depth": "peak_mm", "at": "end_ts"})


def wet_dry_spells(hourly: DataFrame, min_days: int = 3) -> DataFrame:
    """Return runs of at least ``min_days`` wet or dry days. A day without rows ends a run."""
    daily_df = aggregate_daily(hourly).withColumn("is_wet", col("total_mm") >= 1)
    # Gaps and islands: date minus row number is constant across consecutive wet (or dry) days.
    row_number = F.row_number().over(
        Window.partitionBy("station_id", "is_wet").orderBy("local_day")
    )
    return (
        daily_df.withColumn("spell", date_sub("local_day", row_number))
        .groupBy("station_id", "is_wet", "spell")
        .agg(
            F.min("local_day").alias("start_day"),
            F.max("local_day").alias("end_day"),
            count("*").cast("int").alias("spell_days"),
            F.sum("total_mm").alias("total_mm"),
        )
        .filter(col("spell_days") >= min_days)
        .select(
            "station_id", "start_day", "end_day", "is_wet", "spell_days", "total_mm"
        )
    )


def soil_wetness(
    hourly: DataFrame, capacity_mm: float = 150.0, retention_factor: float = 0.9
) -> DataFrame:
    """Compute a daily soil wetness index: the day's rain plus the previous day's decayed index.

    Capping at ``capacity_mm`` makes the recurrence nonlinear, so no window function can express
    it. It is evaluated one station at a time, on at most 366 values per year.
    """

    def update_wetness(wetness: float, rain_mm: int) -> float:
        return min(capacity_mm, rain_mm + retention_factor * wetness)

    def compute_station_wetness(station_table: pa.Table) -> pa.Table:
        days = station_table["local_day"].to_numpy()
        date_range = np.arange(days.min(), days.max() + 1)
        rain_mm = np.zeros(len(date_range), dtype=np.int64)
        rain_mm[(days - date_range[0]).astype(int)] = station_table[
            "total_mm"
        ].to_numpy()
        _, *wetness = accumulate(rain_mm.tolist(), update_wetness, initial=0.0)
        return pa.table(
            {
                "station_id": pa.repeat(
                    station_table["station_id"][0], len(date_range)
                ),
                "local_day": date_range,
                "rain_mm": rain_mm,
                "wetness_mm": pa.array(wetness, pa.float64()),
            }
        )

    by_station = aggregate_daily(clamp_negative_values(hourly)).groupBy("station_id")
    return by_station.applyInArrow(
        compute_station_wetness,
        "station_id string, local_day date, rain_mm long, wetness_mm double",
    )
