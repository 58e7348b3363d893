"""Spatial joins between gauges, implemented as equi-joins on 3D grid cells.

The joins operate on *sites* (distinct coordinates), so co-located stations share a single row.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence, sqrt

from rainledger.functions.geo import AXES, cartesian_m, distance_m, is_valid_position
from rainledger.workspace import materialize

# Gauges within this distance of each other usually record the same rainfall.
NEIGHBOURHOOD_M = 10_000

SITE = ["latitude", "longitude"]
NEAR_SITE = ["near_latitude", "near_longitude"]

_GRID_CELL_COLUMNS = [f"cube_{axis}" for axis in AXES]
# Distances are compared after rounding to metres, so the search radius is padded slightly.
_ROUNDING_TOLERANCE_M = 1.5
# Cell sizes double from 2 m until a cell is large enough to contain the Earth.
_GRID_CELL_SIZES_M = [2.0**level for level in range(1, 25)]


def get_stations_with_valid_coordinates(stations: DataFrame) -> DataFrame:
    """Return the id and site of each station whose coordinates are in range."""
    return stations.filter(is_valid_position(*map(col, SITE))).select(
        "station_id", *SITE
    )


def nearest_stations(stations: DataFrame, count: int) -> DataFrame:
    """Return each station's ``count`` nearest neighbours at any distance, with ties by lowest id.

    Stations without valid coordinates are excluded. For each site, the smallest enclosing grid cell
    with enough stations bounds the search radius, and only cells of that size within the radius are
    searched. The result is exact, and candidate sets stay small in both dense and sparse areas.
    """
    valid_stations = get_stations_with_valid_coordinates(stations)
    # A station is among its own site's nearest, so each site needs one more than ``count``.
    site_limit = count + 1
    candidates = materialize(
        _with_cartesian_coordinates(
            _top_n_per_group(valid_stations, SITE, ["station_id"], site_limit).drop(
                "place"
            )
        )
    )
    cell_size = col("side")
    gridded = _with_grid_cell(
        candidates.withColumn("side", explode(lit(_GRID_CELL_SIZES_M))), cell_size
    )

    probes = _explode_cells_in_radius(
        _compute_search_radius(gridded, site_limit), col("reach"), cell_size
    )
    targets = gridded.withColumnsRenamed(
        dict(zip(SITE, NEAR_SITE, strict=True))
    ).select(
        "side", *_GRID_CELL_COLUMNS, *NEAR_SITE, col("station_id").alias("neighbour_id")
    )
    pairs = probes.join(targets, ["side", *_GRID_CELL_COLUMNS]).select(
        *SITE, "neighbour_id", _pair_distance()
    )

    distance_order = ["distance_m", "neighbour_id"]
    per_site = _top_n_per_group(pairs, SITE, distance_order, site_limit).drop("place")
    neighbours = valid_stations.join(per_site, SITE).filter(
        col("station_id") != col("neighbour_id")
    )
    per_station = _top_n_per_group(neighbours, ["station_id"], distance_order, count)
    return per_station.select("station_id", "place", "neighbour_id", "distance_m")


def _compute_search_radius(gridded: DataFrame, min_stations: int) -> DataFrame:
    """Return each site's cell size (``side``) and radius (``reach``) covering ``min_stations``."""
    cell_stats = gridded.groupBy("side", *_GRID_CELL_COLUMNS).agg(
        F.count("*").alias("stations"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )
    eligible_cells = cell_stats.filter(
        (col("stations") >= min_stations) | (col("side") == _GRID_CELL_SIZES_M[-1])
    )
    max_offsets = [
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in AXES
    ]
    max_distance = sqrt(reduce(add, (offset * offset for offset in max_offsets)))
    # Cells are nested, so the smallest cell also gives the smallest radius.
    return (
        gridded.join(eligible_cells, ["side", *_GRID_CELL_COLUMNS])
        .groupBy(*SITE, *AXES)
        .agg(
            F.min("side").alias("side"),
            F.min(max_distance + _ROUNDING_TOLERANCE_M).alias("reach"),
        )
    )


def _top_n_per_group(
    df: DataFrame, group_by: list[str], order_by: list[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark also applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(cartesian_m(*map(col, SITE)))


def _with_grid_cell(points: DataFrame, cell_size: Column) -> DataFrame:
    return points.withColumns(
        {f"cube_{axis}": floor(col(axis) / cell_size) for axis in AXES}
    )


def _explode_cells_in_radius(
    points: DataFrame, radius: Column, cell_size: Column
) -> DataFrame:
    for axis in AXES:
        low = floor((col(axis) - radius) / cell_size)
        high = floor((col(axis) + radius) / cell_size)
        points = points.withColumn(f"cube_{axis}", explode(sequence(low, high)))
    return points


def _pair_distance() -> Column:
    return distance_m(*map(col, SITE + NEAR_SITE)).alias("distance_m")
