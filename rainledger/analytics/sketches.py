"""Approximate network-wide metrics from mergeable sketches that do not grow with the network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from rainledger.functions.localtime import local_day, local_month

# Rank error of 0.05%.
_PERCENTILE_ACCURACY = 2_000
# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Tracking this many ids keeps every count within 0.2% of the day's rows.
_MAX_TRACKED_IDS = 1_000


def intensity_quantiles(hourly: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of wet-hour rainfall per month."""
    quantiles = {"p50_mm": 0.5, "p90_mm": 0.9, "p99_mm": 0.99}
    estimates = percentile_approx(
        "value_mm", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    wet_hours_df = hourly.filter(col("value_mm") > 0)
    return wet_hours_df.groupBy(local_month("hour_ts").alias("month_start")).agg(
        count("*").alias("wet_hours"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def active_stations(hourly: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct reporting and wet stations over a trailing window for each day with data.

    HyperLogLog sketches are built once per day, and only the sketches are replicated to the
    windows that include that day.
    """
    wet_station_id = when(col("value_mm") > 0, _numeric_station_id())
    daily_sketches_df = hourly.groupBy(local_day("hour_ts").alias("day")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(_numeric_station_id(), _HLL_PRECISION).alias("reporting"),
        hll_sketch_agg(wet_station_id, _HLL_PRECISION).alias("wet"),
    )
    distinct_counts = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{window_days}d")
        for name in ("reporting", "wet")
    )
    return (
        daily_sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("local_day"))
        .agg(
            F.max(when(col("age") == 0, col("rows"))).alias("hour_rows"),
            *distinct_counts,
        )
        .dropna(subset="hour_rows")
    )


def _numeric_station_id() -> Column:
    """Hash the station id, because a sketch would skip the empty string, which is a valid id."""
    return xxhash64("station_id")


def heavy_hitter_stations(readings: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Return the stations whose estimated share of a day's readings is at least ``min_share``."""
    k = lit(int(1 / min_share) + 1)
    top_k = call_function("approx_top_k", col("station_id"), k, lit(_MAX_TRACKED_IDS))
    daily_df = readings.groupBy(local_day("reading_ts").alias("local_day")).agg(
        count("*").alias("day_rows"), top_k.alias("top")
    )
    candidates_df = daily_df.select(
        "*", inline("top").alias("station_id", "estimated_rows")
    )
    heavy_hitters_df = candidates_df.filter(
        col("estimated_rows") >= min_share * col("day_rows")
    )
    return heavy_hitters_df.select(
        "local_day", "station_id", "day_rows", "estimated_rows"
    )
