"""Spatial quality checks against neighbouring gauges, and rainfall interpolation.

Co-located stations are aggregated per site, and sites are matched to neighbours within tiles, so
neither many stations at one site nor a dense network causes row explosion.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    covar_pop,
    date_sub,
    datediff,
    degrees,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from rainledger.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    inverse_square_weight,
    is_valid_position,
)
from rainledger.operators.keyed import hint_sort_merge_join
from rainledger.operators.neighbours import (
    NEIGHBOURHOOD_M,
    SITE,
    nearest_stations,
    get_stations_with_valid_coordinates,
)
from rainledger.operators.rollups import (
    aggregate_daily,
    aggregate_monthly,
    clamp_negative_values,
)
from rainledger.operators.tiles import (
    NeighbourhoodHistogram,
    with_neighbourhood_stats,
    compute_neighbourhood_sums,
    join_station_sites,
)
from rainledger.workspace import materialize

SOAKED_MM = 10
MIN_NEIGHBOURS = 3
MIN_SHARED_DAYS = 30
GRID_POINTS_PER_DEGREE = 50

_SITE_DAY = [*SITE, "local_day"]


def daily_totals_with_sites(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the daily rainfall and site of each station with valid coordinates."""
    return join_station_sites(aggregate_daily(clamp_negative_values(hourly)), stations)


def position_audit(stations: DataFrame) -> DataFrame:
    """Return the stations whose coordinates exclude them from, or distort, spatial analyses.

    The ``problem`` is ``swapped`` or ``off_earth`` for coordinates out of range, ``shared_spot``
    for a station co-located with another, and ``isolated`` for one without a neighbour.
    """
    latitude, longitude = map(col, SITE)
    invalid_reason = when(is_valid_position(longitude, latitude), "swapped").otherwise(
        "off_earth"
    )
    distance = col("distance_m")
    problem = (
        when(~is_valid_position(latitude, longitude), invalid_reason)
        .when(distance == 0, "shared_spot")
        .when(distance.isNull() | (distance > NEIGHBOURHOOD_M), "isolated")
    )
    return (
        stations.join(nearest_stations(stations, 1), "station_id", "left")
        .select(
            "station_id", *SITE, problem.alias("problem"), "neighbour_id", "distance_m"
        )
        .dropna(subset="problem")
    )


def neighbour_check(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Find days when a gauge was dry but its neighbours' median was heavy rain, or vice versa.

    Heavy rain is at least ``SOAKED_MM``. A count-based prefilter removes nearly all station-days,
    so the exact median is computed only for the remaining candidates.
    """
    daily_df = materialize(daily_totals_with_sites(hourly, stations))
    candidates_df = materialize(_suspect_days(daily_df))
    total = col("total_mm")
    median = col("median_mm")
    return (
        with_neighbourhood_stats(
            candidates_df, daily_df, _median_of_others, "median_mm double"
        )
        .filter(
            ((total == 0) & (median >= SOAKED_MM))
            | ((total >= SOAKED_MM) & (median == 0))
        )
        .select("station_id", "local_day", "total_mm", "neighbours", "median_mm")
    )


def _median_of_others(
    cases: pa.Table, near: NeighbourhoodHistogram
) -> list[np.ndarray]:
    """Return the neighbourhood median for each station-day, excluding the station's own total."""
    day = cases["local_day"].to_numpy()
    own_mm = cases["total_mm"].to_numpy()
    cumulative_counts = np.cumsum(np.append(0, near.gauges))
    start, stop = (
        cumulative_counts[np.searchsorted(near.local_day, day, side)]
        for side in ("left", "right")
    )

    def get_neighbour_total(rank: np.ndarray) -> np.ndarray:
        value, next_value = near.total_mm[
            np.searchsorted(cumulative_counts, [rank, rank + 1], "right") - 1
        ]
        return np.where(value < own_mm, value, next_value)

    neighbour_count = stop - start - 1
    return [
        (
            get_neighbour_total(start + (neighbour_count - 1) // 2)
            + get_neighbour_total(start + neighbour_count // 2)
        )
        / 2
    ]


def _suspect_days(daily_df: DataFrame) -> DataFrame:
    """Return dry or heavy-rain station-days where at least half the neighbours had the opposite."""
    is_dry = col("total_mm") == 0
    is_heavy_rain = col("total_mm") >= SOAKED_MM
    counts_df = compute_neighbourhood_sums(
        daily_df, {"gauges": lit(1), "dry": is_dry, "soaked": is_heavy_rain}
    )
    neighbour_count = (col("gauges") - 1).cast("int")
    conflict_count = when(is_dry, col("soaked")).when(is_heavy_rain, col("dry"))
    has_conflict = (least("dry", "soaked") > 0) & (
        2 * greatest("dry", "soaked") >= neighbour_count
    )
    conflicts_df = counts_df.filter(has_conflict & (neighbour_count >= MIN_NEIGHBOURS))
    return (
        daily_df.filter(is_dry | is_heavy_rain)
        .join(hint_sort_merge_join(conflicts_df), _SITE_DAY)
        .filter(2 * conflict_count >= neighbour_count)
        .select(*daily_df.columns, neighbour_count.alias("neighbours"))
    )


def missing_day_fill(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Impute missing days between each station's first and last report from nearby gauges."""
    daily_df = materialize(daily_totals_with_sites(hourly, stations))
    previous_day = lag("local_day").over(
        Window.partitionBy("station_id").orderBy("local_day")
    )
    missing_df = materialize(
        daily_df.withColumn("hole", datediff("local_day", previous_day) - 1)
        .filter(col("hole") > 0)
        .withColumn("days_back", explode(sequence(lit(1), "hole")))
        .select(
            "station_id", *SITE, date_sub("local_day", "days_back").alias("local_day")
        )
    )
    imputed_df = with_neighbourhood_stats(
        missing_df,
        daily_df,
        _interpolate_missing_days,
        "donors int, estimate_mm double",
    )
    return imputed_df.drop(*SITE)


def _interpolate_missing_days(
    cases: pa.Table, near: NeighbourhoodHistogram
) -> list[pa.Array]:
    """Return the reporting gauge count and inverse-distance-weighted mean for each missing day."""
    all_days = np.append(cases["local_day"].to_numpy(), near.local_day)
    dates, day_index = np.unique(all_days, return_inverse=True)
    missing_index, reported_index = np.split(day_index, [cases.num_rows])
    weights = near.gauges / np.maximum(near.distance_m, 1) ** 2
    donor_count, total_weight, weighted_mm = (
        np.bincount(reported_index, values, len(dates))[missing_index]
        for values in (near.gauges, weights, weights * near.total_mm)
    )
    mean = weighted_mm / np.where(donor_count > 0, total_weight, 1)
    return [
        pa.array(donor_count.astype(np.int32)),
        pa.array(mean, mask=donor_count == 0),
    ]


def rain_map_grid(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolate monthly rainfall onto a regular grid by inverse distance weighting."""
    valid_stations_df = get_stations_with_valid_coordinates(stations)
    site_monthly_df = (
        aggregate_monthly(clamp_negative_values(hourly))
        .join(valid_stations_df, "station_id")
        .groupBy(*SITE, "month_start")
        .agg(
            count("*").alias("gauges"),
            F.sum("total_mm").alias("site_mm"),
            F.min("total_mm").alias("least_mm"),
            F.max("total_mm").alias("most_mm"),
        )
    )
    weight = inverse_square_weight(col("distance_m"))
    mean = F.sum(weight * col("site_mm")) / F.sum(weight * col("gauges"))
    # Clamp the mean so floating-point error cannot push it outside the range of its inputs.
    clamped_mean = greatest(F.min("least_mm"), least(F.max("most_mm"), mean))
    return (
        site_monthly_df.join(
            materialize(grid_points_near(valid_stations_df.select(*SITE).distinct())),
            SITE,
        )
        .groupBy("month_start", "lat_index", "lon_index")
        .agg(
            F.sum("gauges").cast("int").alias("station_count"),
            clamped_mean.alias("rain_mm"),
        )
    )


def grid_points_near(sites_df: DataFrame) -> DataFrame:
    """Pair each site with nearby grid points, including across a pole or the antimeridian."""
    per_degree = GRID_POINTS_PER_DEGREE
    pole_index = 90 * per_degree
    antimeridian_index = 180 * per_degree
    lon_count = 360 * per_degree
    latitude, longitude = map(col, SITE)

    def build_index_range(centre: Column, radius_deg: Column) -> Column:
        low = floor((centre - radius_deg) * per_degree)
        high = ceil((centre + radius_deg) * per_degree)
        return sequence(low.cast("int"), least(high, low + (lon_count - 1)).cast("int"))

    radius_rad = (NEIGHBOURHOOD_M + 1) / EARTH_RADIUS_M
    covers_pole = F.abs(latitude) + math.degrees(radius_rad) >= 90
    lon_radius_deg = when(covers_pole, 180.0).otherwise(
        degrees(asin(least(lit(1.0), math.sin(radius_rad) / cos(radians(latitude)))))
    )
    wrapped_lon_index = (
        pmod(col("lon_index") + antimeridian_index, lit(lon_count)) - antimeridian_index
    )
    point = (col("lat_index") / per_degree, col("lon_index") / per_degree)
    return (
        sites_df.withColumn(
            "lat_index",
            explode(build_index_range(latitude, lit(math.degrees(radius_rad)))),
        )
        .filter(F.abs("lat_index") <= pole_index)
        .withColumn("lon_index", explode(build_index_range(longitude, lon_radius_deg)))
        .withColumn("lon_index", wrapped_lon_index)
        .withColumn("distance_m", distance_m(latitude, longitude, *point))
        .filter(col("distance_m") <= NEIGHBOURHOOD_M)
    )


def neighbour_regression(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Regress each station's daily rainfall on its nearest neighbour's using least squares.

    A slope far from 1 with a high correlation indicates gauge overcatch or undercatch.
    """
    nearest_df = nearest_stations(stations, 1).filter(
        col("distance_m") <= NEIGHBOURHOOD_M
    )
    pairs_df = materialize(nearest_df.select("station_id", "neighbour_id"))
    daily_df = aggregate_daily(clamp_negative_values(hourly))
    paired_daily_df = (
        daily_df.toDF("station_id", "local_day", "own_mm")
        .join(pairs_df, "station_id")
        .join(
            hint_sort_merge_join(daily_df.toDF("neighbour_id", "local_day", "near_mm")),
            ["neighbour_id", "local_day"],
        )
    )
    both_vary = (F.min("own_mm") < F.max("own_mm")) & (
        F.min("near_mm") < F.max("near_mm")
    )
    can_fit = (count("*") >= MIN_SHARED_DAYS) & both_vary
    covariance = covar_pop("own_mm", "near_mm")
    slope = try_divide(covariance, var_pop("near_mm"))
    regression_stats = {
        "slope": slope,
        "intercept": avg("own_mm") - slope * avg("near_mm"),
        "correlation": try_divide(
            covariance, sqrt(var_pop("own_mm") * var_pop("near_mm"))
        ),
    }
    regression_df = paired_daily_df.groupBy("station_id").agg(
        count("*").alias("shared_days"),
        *(when(can_fit, value).alias(name) for name, value in regression_stats.items()),
    )
    return pairs_df.join(regression_df, "station_id", "left").fillna(0, "shared_days")
