"""Mean areal rainfall for each feed's region, using nearest-gauge (Thiessen) area weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    count,
    explode,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
    year,
)

from rainledger.analytics.spatial import GRID_POINTS_PER_DEGREE, grid_points_near
from rainledger.functions.geo import distance_matrix_m
from rainledger.operators.neighbours import SITE, get_stations_with_valid_coordinates
from rainledger.operators.pages import flatten_stations, get_valid_pages
from rainledger.operators.rollups import aggregate_daily, clamp_negative_values
from rainledger.workspace import materialize

_POINT = ["lat_index", "lon_index"]
_POINTS_PER_PARTITION = 1024
_PARTITION_KEY = ["feed_id", "part", "year"]


def areal_rainfall(
    pages: DataFrame, hourly: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute ``areal_mm`` for each feed and day on which at least one of its gauges has a total.

    A feed's gauges are the stations with valid coordinates listed in its valid pages. Its region
    is the set of grid points in their neighbourhoods. Each point is assigned the total of the
    nearest reporting gauge, with no distance limit, and is weighted by its cell area. Work is
    partitioned by feed, subset of grid points and year.
    """
    feed_stations = (
        flatten_stations(get_valid_pages(pages))
        .select("feed_id", "station_id")
        .distinct()
    )
    gauges = materialize(
        feed_stations.join(get_stations_with_valid_coordinates(stations), "station_id")
    )
    nearby_points = grid_points_near(gauges.select("feed_id", *SITE).distinct())
    coords = (col(index) / GRID_POINTS_PER_DEGREE for index in _POINT)
    points = materialize(
        nearby_points.select("feed_id", *coords).distinct().toDF("feed_id", *SITE)
    )
    regions = materialize(
        points.groupBy("feed_id").agg(
            count("*").alias("grid_points"),
            ceil(count("*") / _POINTS_PER_PARTITION).alias("parts"),
            F.sum(cos(radians("latitude"))).alias("area"),
        )
    )
    totals = aggregate_daily(clamp_negative_values(hourly)).join(gauges, "station_id")
    totals = materialize(totals.withColumn("year", year("local_day")))

    partition_id = explode(sequence(lit(0), col("parts") - 1))
    reports = totals.join(regions, "feed_id").withColumn("part", partition_id)
    grid = points.join(regions, "feed_id").withColumn(
        "part", pmod(xxhash64(*SITE), "parts")
    )
    grid = materialize(
        grid.join(totals.select("feed_id", "year").distinct(), "feed_id")
    )
    volumes = (
        reports.groupBy(*_PARTITION_KEY)
        .cogroup(grid.groupBy(*_PARTITION_KEY))
        .applyInArrow(
            _sum_area_weighted_rain,
            "feed_id long, local_day date, gauges long, volume double",
        )
        .groupBy("feed_id", "local_day", "gauges")
        .agg(F.sum("volume").alias("volume"))
    )
    areal_mean = (col("volume") / col("area")).alias("areal_mm")
    region_volumes = volumes.join(regions, "feed_id")
    return region_volumes.select(
        "feed_id", "local_day", "gauges", "grid_points", areal_mean
    )


def _sum_area_weighted_rain(reports: pa.Table, points: pa.Table) -> pa.Table:
    """For each day, sum cell area times the nearest reporting gauge's total over all points."""

    def get_coordinates(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in SITE])

    _, first_row_idx, gauge_idx = np.unique(
        reports["station_id"].to_numpy(), True, True
    )
    days, day_idx = np.unique(reports["local_day"].to_numpy(), return_inverse=True)
    totals = np.full((len(days), len(first_row_idx)), np.nan)
    totals[day_idx, gauge_idx] = reports["total_mm"].to_numpy()

    distances = distance_matrix_m(
        get_coordinates(points), get_coordinates(reports)[first_row_idx]
    )
    rain = np.full((len(days), points.num_rows), np.nan)
    unfilled_days = np.arange(len(days))
    for next_nearest in np.argsort(distances, axis=1, kind="stable").T:
        current = rain[unfilled_days]
        rain[unfilled_days] = np.where(
            np.isnan(current), totals[np.ix_(unfilled_days, next_nearest)], current
        )
        unfilled_days = unfilled_days[np.isnan(rain[unfilled_days]).any(axis=1)]
    return pa.table(
        {
            "feed_id": pa.repeat(reports["feed_id"][0], len(days)),
            "local_day": days,
            "gauges": np.bincount(day_idx),
            "volume": rain @ np.cos(np.radians(points["latitude"].to_numpy())),
        }
    )
