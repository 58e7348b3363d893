"""Daily rainfall maps with uncertainty estimates, using local ordinary kriging.

Gauges are first averaged within grid cells. Every gauge contributes, but each grid point is
estimated from at most the sixteen surrounding cells, regardless of network density.

The variogram is fitted to individual gauges, not cells. Every gauge is compared, on all days,
with its nearest neighbours and with a sampled gauge in any direction at each scale from 1 to 64 km.

Rainfall variance grows with the amount. The variogram is therefore normalised by the local amount
plus one millimetre, and rescaled by the estimate at each point.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from rainledger.functions.geo import AXES, cartesian_m, distance_m
from rainledger.operators.keyed import hint_sort_merge_join
from rainledger.operators.neighbours import (
    SITE,
    nearest_stations,
    get_stations_with_valid_coordinates,
)
from rainledger.operators.rollups import aggregate_daily, clamp_negative_values
from rainledger.workspace import materialize

CELLS_PER_DEGREE = 10

_CELL = ["cell_row", "cell_column"]
_POINT = ["lat_index", "lon_index"]
_NEAREST_NEIGHBOUR_COUNT = 2
_SCALES_M = [1_000 * 2**level for level in range(7)]
_BINS_PER_DOUBLING = 3
_CANDIDATE_RANGES_M = np.geomspace(100, 300_000, 85).tolist()
_CANDIDATE_SMOOTHNESS = (1.0, 1.25, 1.5, 1.75, 2.0)
_RAIN_MAP_SCHEMA = "local_day date, lat_index int, lon_index int, cells int, rain_mm double, std_mm double"


@dataclass(frozen=True)
class Variogram:
    """Powered exponential model of rainfall semivariance as a function of distance.

    A ``smoothness`` of 1 suits patchy showers, while 2 suits widespread, uniform rain.
    """

    nugget: float
    sill: float
    range_m: float
    smoothness: float = 1.0

    def __call__(self, distance_m: np.ndarray) -> np.ndarray:
        return self.nugget - self.sill * np.expm1(
            -((distance_m / self.range_m) ** self.smoothness)
        )

    @classmethod
    def fit(
        cls, distance_m: np.ndarray, semivariance: np.ndarray, pair_counts: np.ndarray
    ) -> Variogram | None:
        """Fit binned semivariances by weighted least squares. Return None if empty or all zero."""
        if not semivariance.any():
            return None
        weight = np.sqrt(pair_counts)
        # A small positive nugget keeps every kriging system nonsingular.
        lower_bound = 0.01 * semivariance.max()

        def fit_for_shape(shape: tuple[float, float]) -> Variogram:
            design = np.column_stack(
                [weight, weight * cls(0.0, 1.0, *shape)(distance_m)]
            )
            solution, *_ = np.linalg.lstsq(design, weight * semivariance)
            return cls(*np.maximum(solution, lower_bound).tolist(), *shape)

        def weighted_squared_error(model: Variogram) -> float:
            return np.sum(pair_counts * (model(distance_m) - semivariance) ** 2)

        return min(
            map(fit_for_shape, product(_CANDIDATE_RANGES_M, _CANDIDATE_SMOOTHNESS)),
            key=weighted_squared_error,
        )


def kriged_rain_map(
    hourly: DataFrame, stations: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Estimate daily ``rain_mm`` and its standard error at the corners of cells with gauges.

    A point's coordinates are its indexes divided by ``cells_per_degree``. It has a row for each
    day on which any of the surrounding ``cells`` reported. If no variogram can be fitted, cells
    are weighted by inverse squared distance and ``std_mm`` is null.
    """
    grid = _Grid(cells_per_degree)
    gauges_df = grid.locate(get_stations_with_valid_coordinates(stations))
    cells_df = materialize(
        gauges_df.groupBy(*_CELL).agg(*(avg(axis).alias(axis) for axis in AXES))
    )
    daily_df = materialize(aggregate_daily(clamp_negative_values(hourly)))
    variogram = fit_variogram(daily_df, stations)

    by_cell = daily_df.join(gauges_df, "station_id").groupBy(*_CELL, "local_day")
    cell_daily_df = by_cell.agg(avg("total_mm").alias("rain_mm"))
    series_df = cell_daily_df.groupBy(*_CELL).agg(
        collect_list(struct("local_day", "rain_mm")).alias("series")
    )
    by_point = grid.surroundings(cells_df).join(series_df, _CELL).groupBy(*_POINT)
    return by_point.applyInArrow(
        lambda nearby_cells: _krige_point(nearby_cells, variogram), _RAIN_MAP_SCHEMA
    )


@dataclass(frozen=True)
class _Grid:
    per_degree: int

    def locate(self, stations: DataFrame) -> DataFrame:
        """Add each station's grid cell and Cartesian coordinates."""
        row, column = (
            floor(col(angle) * self.per_degree).cast("int") for angle in SITE
        )
        cell_indexes = {"cell_row": row, "cell_column": self._wrapped(column)}
        return stations.withColumns(cell_indexes | cartesian_m(*map(col, SITE)))

    def shifted(
        self,
        cells_df: DataFrame,
        offsets: Iterable[tuple[int, int]],
        output_cols: list[str],
    ) -> DataFrame:
        """Explode each cell into one row per offset, with shifted indexes in ``output_cols``."""
        offset = col("offset")
        indexes = (
            col("cell_row") + offset[0],
            self._wrapped(col("cell_column") + offset[1]),
        )
        exploded_df = cells_df.withColumn(
            "offset", explode(lit([list(pair) for pair in offsets]))
        )
        return exploded_df.withColumns(
            dict(zip(output_cols, indexes, strict=True))
        ).drop("offset")

    def surroundings(self, cells_df: DataFrame) -> DataFrame:
        """Pair each cell corner with nearby cells, using coordinates relative to that corner."""
        corners_df = self.shifted(cells_df, product((0, 1), repeat=2), _POINT)
        valid_corners_df = corners_df.filter(col("lat_index") <= 90 * self.per_degree)
        nearby_cells_df = self.shifted(
            cells_df, product((-1, 0, 1, 2), repeat=2), _POINT
        )
        point = cartesian_m(*(col(index) / self.per_degree for index in _POINT))
        relative_coords = {axis: col(axis) - point[axis] for axis in AXES}
        return nearby_cells_df.join(valid_corners_df, _POINT, "left_semi").withColumns(
            relative_coords
        )

    def _wrapped(self, lon_index: Column) -> Column:
        antimeridian_index = 180 * self.per_degree
        return (
            pmod(lon_index + antimeridian_index, lit(2 * antimeridian_index))
            - antimeridian_index
        )


def fit_variogram(daily_df: DataFrame, stations: DataFrame) -> Variogram | None:
    """Fit a variogram to the stations' daily ``total_mm``. Only a few dozen bins are collected."""
    neighbour_daily_df = hint_sort_merge_join(
        daily_df.toDF("neighbour_id", "local_day", "other_mm")
    )
    own_mm = col("total_mm").cast("double")
    other_mm = col("other_mm")
    bins_df = (
        daily_df.join(materialize(_sample_gauge_pairs(stations)), "station_id")
        .join(neighbour_daily_df, ["neighbour_id", "local_day"])
        .groupBy(floor(log2(col("distance_m") + 1) * _BINS_PER_DOUBLING).alias("bin"))
        .agg(
            F.round(avg("distance_m")),
            F.round(
                F.sum((own_mm - other_mm) * (own_mm - other_mm))
                / F.sum(2 + own_mm + other_mm),
                6,
            ),
            count("*"),
        )
    )
    return Variogram.fit(
        *np.array(sorted(bins_df.drop("bin").collect()), float).reshape(-1, 3).T
    )


def _sample_gauge_pairs(stations: DataFrame) -> DataFrame:
    """Sample distinct, unordered gauge pairs with their distances.

    Each gauge is paired with its nearest neighbours and, at each scale, with the next gauge in
    hash order within the same 3D grid cell.
    """
    station_scales_df = get_stations_with_valid_coordinates(stations).withColumn(
        "scale", explode(lit(_SCALES_M))
    )
    cell_keys = (
        floor(axis / col("scale")) for axis in cartesian_m(*map(col, SITE)).values()
    )
    hash_window = Window.partitionBy("scale", *cell_keys).orderBy(
        xxhash64("scale", "station_id")
    )
    with_next_df = station_scales_df.withColumn(
        "next", lead(struct("station_id", *SITE)).over(hash_window)
    )
    pair_distance = distance_m(*map(col, SITE), *(col("next")[angle] for angle in SITE))
    sampled_pairs_df = with_next_df.dropna(subset="next").select(
        "station_id", "next.station_id", pair_distance
    )
    pairs_df = (
        nearest_stations(stations, _NEAREST_NEIGHBOUR_COUNT)
        .drop("place")
        .union(sampled_pairs_df)
    )
    id_cols = ["station_id", "neighbour_id"]
    canonical_pairs_df = pairs_df.select(
        least(*id_cols), greatest(*id_cols), "distance_m"
    )
    return canonical_pairs_df.toDF(*id_cols, "distance_m").distinct()


def _krige_point(nearby_cells: pa.Table, variogram: Variogram | None) -> pa.Table:
    """Estimate all days for one grid point. Days with the same reporting cells share weights."""
    series = nearby_cells["series"].combine_chunks()
    cell_index = pc.list_parent_indices(series).to_numpy()
    reported_days, amounts = series.flatten().flatten()
    days, day_index = np.unique(
        reported_days.to_numpy(zero_copy_only=False), return_inverse=True
    )
    rain_mm = np.zeros((len(days), nearby_cells.num_rows))
    rain_mm[day_index, cell_index] = amounts.to_numpy()

    masks, mask_index = np.unique(
        np.bincount(day_index, 1 << cell_index).astype(int), return_inverse=True
    )
    has_data = (masks[:, None] >> np.arange(nearby_cells.num_rows)) % 2 == 1
    positions = np.column_stack([nearby_cells[axis].to_numpy() for axis in AXES])
    if variogram is None:
        idw_weights = has_data / np.square(positions).sum(axis=1).clip(min=1)
        weights = idw_weights / idw_weights.sum(axis=1)[:, None]
        variance = np.full(len(masks), np.nan)
    else:
        weights, variance = _kriging_weights(positions, has_data, variogram)

    estimate = np.maximum((weights[mask_index] * rain_mm).sum(axis=1), 0)
    std_error = np.sqrt(variance[mask_index] * (1 + estimate)).round(4)
    return pa.table(
        {
            "local_day": days,
            **{index: pa.repeat(nearby_cells[index][0], len(days)) for index in _POINT},
            "cells": has_data.sum(axis=1, dtype=np.int32)[mask_index],
            "rain_mm": estimate.round(4),
            "std_mm": pa.array(std_error, mask=np.isnan(std_error)),
        }
    )


def _kriging_weights(
    positions: np.ndarray, has_data: np.ndarray, variogram: Variogram
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kriging weights and variance at the origin for each cell mask in ``has_data``."""
    size = len(positions)
    system = np.ones((size + 1, size + 1))
    system[:size, :size] = variogram(
        np.linalg.norm(positions[:, None] - positions, axis=2)
    )
    np.fill_diagonal(system, 0)
    rhs = np.append(variogram(np.linalg.norm(positions, axis=1)), 1)

    # Replace the equation for each cell without data with "weight = 0".
    active = np.column_stack([has_data, np.ones(len(has_data), bool)])
    systems = np.where(
        active[:, :, None] & active[:, None, :], system, np.eye(size + 1)
    )
    solution = np.linalg.solve(systems, (rhs * active)[:, :, None])[:, :, 0]
    return solution[:, :size], np.maximum(solution @ rhs, 0)
