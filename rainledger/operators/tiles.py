"""Neighbourhood operations, partitioned by spatial tile to avoid materializing site pairs as rows.

Space is divided into cubic tiles. Each site belongs to one and is replicated to the others that its
neighbourhood overlaps. The unit of work is one tile and one time bucket. A site's daily rows are
shuffled as a *series*, one row of arrays per bucket, to avoid repeating its coordinates and tile.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainledger.functions.geo import AXES, cartesian_m, distance_matrix_m
from rainledger.operators.components import smallest_reachable
from rainledger.operators.neighbours import (
    NEIGHBOURHOOD_M,
    SITE,
    get_stations_with_valid_coordinates,
)

_TILE_COLUMNS = [f"tile_{axis}" for axis in AXES]
_SERIES_KEY = [*SITE, "stretch"]
_TILE_SIDE_M = 8 * NEIGHBOURHOOD_M
_DAYS_PER_BUCKET = 256
_SLOTS_PER_BUCKET = 2048
_ROWS_PER_BATCH = 256


class NeighbourhoodHistogram(NamedTuple):
    """Counts of ``gauges`` near a site for each daily total, sorted by day and then by total."""

    local_day: np.ndarray
    total_mm: np.ndarray
    gauges: np.ndarray
    distance_m: np.ndarray


def join_station_sites(
    station_days: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join station-days to valid station coordinates, keeping each station's rows together.

    The ordering does not affect results, but it yields longer series that are cheaper to shuffle.
    """
    # A broadcast join would leave each station's days scattered across all partitions.
    sites = get_stations_with_valid_coordinates(stations).hint("shuffle_hash")
    return station_days.join(sites, "station_id", how).sortWithinPartitions(
        *SITE, "local_day"
    )


def compute_neighbourhood_sums(
    station_days: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Sum ``metrics`` over the neighbouring stations of each site, per ``local_day``.

    The site's own stations are included. True counts as 1 and null as 0, and the sums are doubles.
    """
    names = list(metrics)
    double_metrics = {
        n: coalesce(value.cast("double"), lit(0.0)) for n, value in metrics.items()
    }
    metrics_df = station_days.withColumns(double_metrics).select(
        *SITE, "local_day", *names
    )

    def aggregate_tile(tile: pa.Table) -> pa.Table:
        sites, site_idx, daily = _unpack_series(tile, ["local_day", *names])
        dates, day_idx = np.unique(daily["local_day"].to_numpy(), return_inverse=True)
        values = np.zeros((len(sites), len(dates), len(names)))
        np.add.at(
            values,
            (site_idx, day_idx),
            np.column_stack([daily[n].to_numpy() for n in names]),
        )
        batches = np.array_split(sites, len(sites) // _ROWS_PER_BATCH + 1)
        sums = np.concatenate(
            [
                np.tensordot(_compute_proximity_mask(batch, sites), values, 1)
                for batch in batches
            ]
        )
        is_own = np.zeros(values.shape[:2], bool)
        is_own[site_idx, day_idx] = _repeat_per_day(tile, tile["is_own"].to_numpy())
        site_idx, day_idx = np.nonzero(is_own)
        columns = [*sites[site_idx].T, dates[day_idx], *sums[site_idx, day_idx].T]
        return pa.table(columns, [*SITE, "local_day", *names])

    tiles = _group_by_tile_and_bucket(
        _replicate_to_tiles(_pack_series(metrics_df, names))
    )
    return tiles.applyInArrow(aggregate_tile, metrics_df.schema.toNullable())


def with_neighbourhood_stats(
    targets: DataFrame,
    station_days: DataFrame,
    stats_func: Callable[[pa.Table, NeighbourhoodHistogram], list],
    stats_schema: str,
) -> DataFrame:
    """Add statistics of nearby station-days to ``targets``, each a site and a ``local_day``.

    ``stats_func`` receives one site's targets in a time bucket and the histogram of nearby totals,
    including the site's own. It returns one array for each column of ``stats_schema``.
    """
    target_columns = targets.columns
    schema = StructType(
        [*targets.schema, *StructType.fromDDL(stats_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_tile_stats(tile_targets: pa.Table, tile: pa.Table) -> pa.Table:
        if not tile_targets.num_rows:
            return arrow_schema.empty_table()
        sites, site_idx, daily = _unpack_series(
            tile, ["local_day", "total_mm", "gauges"]
        )
        order = pc.sort_indices(
            daily, [("local_day", "ascending"), ("total_mm", "ascending")]
        )
        values = [column.to_numpy() for column in daily.take(order).columns]
        site_idx = site_idx[order.to_numpy()]
        target_sites, target_site_idx = _get_distinct_sites(tile_targets)
        results = []
        for i in range(len(target_sites)):
            distances = distance_matrix_m(target_sites[[i]], sites)[0, site_idx]
            is_near = distances <= NEIGHBOURHOOD_M
            histogram = NeighbourhoodHistogram(
                *(column[is_near] for column in (*values, distances))
            )
            site_rows = tile_targets.select(target_columns).filter(target_site_idx == i)
            results.append(
                pa.table(
                    site_rows.columns + stats_func(site_rows, histogram),
                    schema=arrow_schema,
                )
            )
        return pa.concat_tables(results).combine_chunks()

    daily_totals = station_days.select(
        *SITE, "local_day", "total_mm", lit(1).cast("long").alias("gauges")
    )
    grouped_targets = _group_by_tile_and_bucket(
        _replicate_to_tiles(_with_day_bucket(targets)).where("is_own")
    )
    tiles = grouped_targets.cogroup(
        _group_by_tile_and_bucket(
            _replicate_to_tiles(_pack_series(daily_totals, ["gauges"]))
        )
    )
    return tiles.applyInArrow(compute_tile_stats, schema)


def build_spanning_edges(nodes: DataFrame) -> DataFrame:
    """Build edges that span each connected component, with at most one edge per node and tile.

    A ``node`` has a site and an interval from ``first_slot`` to ``last_slot``. Two nodes are
    adjacent if their sites are neighbours and their intervals overlap.
    """

    def build_spanning_forest(tile: pa.Table) -> np.ndarray:
        roots = np.arange(tile.num_rows)
        for edges in _iter_adjacent_pairs(tile, roots):
            roots[:] = smallest_reachable(edges, len(roots))[roots]
        ids = tile["node"].to_numpy()
        return np.column_stack([ids, ids[roots]])[ids != ids[roots]]

    return _build_edges_by_tile(nodes, build_spanning_forest)


def find_adjacent_node_pairs(node_parts: DataFrame) -> DataFrame:
    """Return distinct pairs of adjacent nodes, the earlier first. A node may span multiple rows."""

    def find_tile_pairs(tile: pa.Table) -> np.ndarray:
        pairs = [
            np.unique(edges, axis=0)
            for edges in _iter_adjacent_pairs(tile, tile["node"].to_numpy())
        ]
        return np.concatenate(pairs)

    return _build_edges_by_tile(node_parts, find_tile_pairs).distinct()


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to all tiles its neighbourhood overlaps. ``is_own`` marks its own tile."""
    is_own, radius = lit(True), NEIGHBOURHOOD_M + 1
    for name, coordinate in zip(
        _TILE_COLUMNS, cartesian_m(*map(col, SITE)).values(), strict=True
    ):
        min_tile, own_tile, max_tile = (
            floor((coordinate + offset) / _TILE_SIDE_M)
            for offset in (-radius, 0, radius)
        )
        df = df.withColumn(name, explode(sequence(min_tile, max_tile)))
        is_own &= col(name) == own_tile
    return df.withColumn("is_own", is_own)


def _with_day_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("stretch", floor(unix_date("local_day") / _DAYS_PER_BUCKET))


def _group_by_tile_and_bucket(df: DataFrame) -> GroupedData:
    return df.groupBy(*_TILE_COLUMNS, "stretch")


def _pack_series(station_days: DataFrame, sum_columns: list[str]) -> DataFrame:
    """Pack rows by site and time bucket (``stretch``), collecting each other column into an array.

    Rows that differ only in ``sum_columns`` are summed, which compacts co-located stations. This
    runs per batch without a shuffle, so a series or a sum may be split across several rows.
    """
    array_columns = [name for name in station_days.columns if name not in SITE]
    keys = [*_SERIES_KEY, *(name for name in array_columns if name not in sum_columns)]
    bucketed = _with_day_bucket(station_days)
    schema = bucketed.select(
        *_SERIES_KEY, *(array(name).alias(name) for name in array_columns)
    ).schema

    def aggregate_table(
        table: pa.Table, group_by: list[str], names: list[str], agg_func: str
    ) -> pa.Table:
        groups = table.group_by(group_by, use_threads=False).aggregate(
            [(name, agg_func) for name in names]
        )
        return groups.select(
            group_by + [f"{name}_{agg_func}" for name in names]
        ).rename_columns(group_by + names)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = aggregate_table(pa.table(batch), keys, sum_columns, "sum")
            yield from aggregate_table(
                sums, _SERIES_KEY, array_columns, "list"
            ).to_batches()

    return bucketed.mapInArrow(pack_batches, schema.toNullable())


def _unpack_series(
    series: pa.Table, columns: list[str]
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Flatten series, returning the distinct sites, each row's site index and the daily rows."""
    sites, site_idx = _get_distinct_sites(series)
    daily = pa.table({name: pc.list_flatten(series[name]) for name in columns})
    return sites, _repeat_per_day(series, site_idx), daily


def _repeat_per_day(series: pa.Table, values: np.ndarray) -> np.ndarray:
    return np.repeat(values, pc.list_value_length(series["local_day"]).to_numpy())


def _build_edges_by_tile(
    nodes: DataFrame, edge_func: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    def build_tile_edges(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(edge_func(tile.sort_by("first_slot")).T), ["node", "other_node"]
        )

    slot_columns = ("first_slot", "last_slot")
    buckets = sequence(*(floor(col(name) / _SLOTS_PER_BUCKET) for name in slot_columns))
    replicated = _replicate_to_tiles(
        nodes.select("node", *SITE, *slot_columns, explode(buckets).alias("stretch"))
    )
    tiles = replicated.groupBy(*_TILE_COLUMNS, "stretch")
    return tiles.applyInArrow(build_tile_edges, "node long, other_node long")


def _iter_adjacent_pairs(tile: pa.Table, labels: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the label pairs of adjacent rows whose labels differ, one batch of rows at a time."""
    sites, site_idx = _get_distinct_sites(tile)
    starts = tile["first_slot"].to_numpy()
    ends = tile["last_slot"].to_numpy()
    for offset in range(0, tile.num_rows, _ROWS_PER_BATCH):
        batch = slice(offset, offset + _ROWS_PER_BATCH)
        candidates = slice(offset, np.searchsorted(starts, ends[batch].max(), "right"))
        batch_site_idx, inverse = np.unique(site_idx[batch], return_inverse=True)
        is_adjacent = _compute_proximity_mask(sites[batch_site_idx], sites)[inverse][
            :, site_idx[candidates]
        ]
        is_adjacent &= (starts[batch, None] <= starts[candidates]) & (
            starts[candidates] <= ends[batch, None]
        )
        left_idx, right_idx = np.nonzero(
            is_adjacent & (labels[batch, None] != labels[candidates])
        )
        yield np.column_stack([labels[offset + left_idx], labels[offset + right_idx]])


def _get_distinct_sites(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    coordinates = np.column_stack([tile[name].to_numpy() for name in SITE])
    return np.unique(coordinates, axis=0, return_inverse=True)


def _compute_proximity_mask(sites: np.ndarray, other_sites: np.ndarray) -> np.ndarray:
    return distance_matrix_m(sites, other_sites) <= NEIGHBOURHOOD_M
