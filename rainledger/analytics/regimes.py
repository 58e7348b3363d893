"""Cluster stations into regimes by their diurnal rainfall profiles."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from rainledger.analytics.dashboards import rain_by_hour_of_day
from rainledger.functions.localtime import HOURS_PER_DAY
from rainledger.workspace import materialize

REGIMES = 4

_HOURS = range(HOURS_PER_DAY)
# K-means converges once at most this fraction of stations would change cluster.
_CONVERGENCE_THRESHOLD = 0.01
# A squared distance below this is floating-point error, not a difference between profiles.
_DISTANCE_EPSILON = 1e-24

Centroids = dict[int, list[float]]


def station_regimes(hourly: DataFrame) -> DataFrame:
    """Return each station's regime and the distance from its diurnal profile to the centroid.

    Uses k-means, initialised from each station's rainiest quarter of the day. This makes the
    result deterministic and never worse than the initial grouping. Only cluster-level results are
    collected to the driver.
    """
    profiles_df = materialize(_build_diurnal_profiles(hourly))
    regime = _rainiest_part_of_day()
    centroids, _ = _compute_centroids(profiles_df, regime, regime)
    while centroids:
        new_regime = _nearest_centroid(
            centroids | _reseed_empty_cluster(profiles_df, centroids)
        )["regime"]
        new_centroids, reassigned_fraction = _compute_centroids(
            profiles_df, new_regime, regime
        )
        if (
            reassigned_fraction <= _CONVERGENCE_THRESHOLD
            and new_centroids.keys() == centroids.keys()
        ):
            break
        regime, centroids = new_regime, new_centroids

    squared_distance = lit(None).cast("double")
    for regime_id, centroid in centroids.items():
        is_assigned = col("regime") == regime_id
        squared_distance = when(is_assigned, _squared_distance(centroid)).otherwise(
            squared_distance
        )
    labelled_df = profiles_df.withColumn("regime", regime)
    return labelled_df.select(
        "station_id", "rain_mm", "regime", sqrt(squared_distance).alias("distance")
    )


def _build_diurnal_profiles(hourly: DataFrame) -> DataFrame:
    """Return each station's total rainfall and a ``profile`` of its fraction by hour of day."""
    rain_mm = col("rain_mm")
    hour_totals = (
        F.sum(when(col("hour_of_day") == hour, rain_mm).otherwise(0)) for hour in _HOURS
    )
    profile = array(*(amount / F.sum(rain_mm) for amount in hour_totals))
    by_station = rain_by_hour_of_day(hourly).groupBy("station_id")
    return by_station.agg(F.sum(rain_mm).alias("rain_mm"), profile.alias("profile"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _rainiest_part_of_day() -> Column:
    hours_per_part = HOURS_PER_DAY // REGIMES
    parts = (
        F.slice("profile", start + 1, hours_per_part)
        for start in _HOURS[::hours_per_part]
    )
    amounts = array(*(F.round(_array_sum(part) * col("rain_mm")) for part in parts))
    return (array_position(amounts, array_max(amounts)) - 1).cast("int")


def _compute_centroids(
    profiles_df: DataFrame, regime: Column, previous_regime: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty cluster and the fraction of stations reassigned."""
    cluster_stats = (
        profiles_df.withColumns({"regime": regime, "before": previous_regime})
        .groupBy("regime")
        .agg(
            array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("mean"),
            count("*").alias("stations"),
            count_if(col("regime") != col("before")).alias("moved"),
        )
        .collect()
    )
    station_count = sum(row.stations for row in cluster_stats)
    reassigned_count = sum(row.moved for row in cluster_stats)
    return {row.regime: row.mean for row in cluster_stats}, reassigned_count / max(
        station_count, 1
    )


def _squared_distance(centroid: list[float]) -> Column:
    return _array_sum(
        zip_with("profile", lit(np.array(centroid)), lambda a, b: (a - b) * (a - b))
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared distance (``misfit``) to the nearest ``regime`` and its id."""
    candidates = (
        struct(
            _squared_distance(centroid).alias("misfit"), lit(regime_id).alias("regime")
        )
        for regime_id, centroid in centroids.items()
    )
    return array_min(array(*candidates))


def _reseed_empty_cluster(profiles_df: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = set(range(REGIMES)) - centroids.keys()
    if not empty_clusters:
        return {}
    candidate = struct(
        _nearest_centroid(centroids)["misfit"].alias("misfit"), "profile"
    )
    (farthest,) = profiles_df.agg(F.max(candidate)).first()
    return (
        {min(empty_clusters): farthest.profile}
        if farthest.misfit > _DISTANCE_EPSILON
        else {}
    )
