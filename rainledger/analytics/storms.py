"""Spatiotemporal clustering of hourly totals into storms and of readings into rain cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    degrees,
    hypot,
    lit,
    min_by,
    pmod,
    radians,
    sin,
    struct,
    timestamp_seconds,
    when,
)

from rainledger.analytics.gauge_health import sensor_fault_flags
from rainledger.functions.geo import (
    AXES,
    cartesian_m,
    distance_m,
    heading_deg,
    surface_position,
)
from rainledger.functions.localtime import (
    REPORTING_SECONDS,
    SECONDS_PER_HOUR,
    slot_number,
)
from rainledger.operators.components import with_components
from rainledger.operators.keyed import hint_sort_merge_join
from rainledger.operators.neighbours import (
    NEAR_SITE,
    SITE,
    get_stations_with_valid_coordinates,
)
from rainledger.operators.numbering import with_row_number
from rainledger.operators.tiles import build_spanning_edges, find_adjacent_node_pairs
from rainledger.workspace import materialize

HEAVY_HOUR_MM = 5

_CELL_SUMS = ["rain_mm", "suspect_readings", "suspect_mm"]


def storm_clusters(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per storm, a connected component of heavy-rain hours.

    Hours at neighbouring sites are connected if they are at most an hour apart. Consecutive heavy
    hours at one site are always connected, so each such spell is collapsed into a single node.
    """
    valid_stations = get_stations_with_valid_coordinates(stations)
    heavy = (
        hourly.filter(col("value_mm") >= HEAVY_HOUR_MM)
        .join(valid_stations, "station_id")
        .withColumn("slot", slot_number("hour_ts", SECONDS_PER_HOUR))
    )
    row_number = F.row_number().over(Window.partitionBy(*SITE).orderBy("slot"))
    spells = (
        heavy.select(*SITE, "slot")
        .distinct()
        .withColumn("spell", col("slot") - row_number)
    )
    station_spells = materialize(
        heavy.join(hint_sort_merge_join(spells), [*SITE, "slot"])
        .groupBy(*SITE, "spell", "station_id")
        .agg(
            F.min("hour_ts").alias("first_hour_ts"),
            F.max("hour_ts").alias("last_hour_ts"),
            count("*").alias("station_hours"),
            F.sum("value_mm").alias("total_mm"),
        )
    )
    site_spells = station_spells.groupBy(*SITE, "spell").agg(
        slot_number(F.min("first_hour_ts"), SECONDS_PER_HOUR).alias("first_slot"),
        (slot_number(F.max("last_hour_ts"), SECONDS_PER_HOUR) + 1).alias("last_slot"),
    )
    nodes = with_row_number(site_spells, ["first_slot", *SITE], "node")
    storms = with_components(nodes, build_spanning_edges(nodes))

    start = F.min("first_hour_ts").alias("first_hour_ts")
    end = F.max("last_hour_ts").alias("last_hour_ts")
    sum_exprs = [F.sum(name).alias(name) for name in ("station_hours", "total_mm")]
    first_station = min_by("station_id", struct("first_hour_ts", "station_id"))
    station_count = count("*").alias("station_count")
    return (
        station_spells.join(hint_sort_merge_join(storms), [*SITE, "spell"])
        .groupBy("component", "station_id")
        .agg(start, end, *sum_exprs)
        .groupBy("component")
        .agg(
            start,
            first_station.alias("first_station_id"),
            end,
            station_count,
            *sum_exprs,
        )
        .drop("component")
    )


def storm_tracks(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per rain cell and five-minute frame, with track, motion, splits and merges.

    A cell is a connected component of neighbouring wet sites in one frame. An edge links it to each
    adjacent cell in the previous frame, and a track is a connected component of those cells.
    ``merged`` flags a cell with multiple predecessors, and ``splits`` one with multiple successors.
    All wet readings are included; ``suspect_readings`` and ``suspect_mm`` report how much of a cell
    comes from spikes and stuck counters.

    Speed and heading describe the cell's rainfall-weighted centroid. They are null across a split
    or a merge, where the centroid jumps. Gauges are sparse, so frame-to-frame estimates are coarse;
    the track's mean velocity is more stable.
    """
    is_wet = col("value_mm") > 0
    mm = col("value_mm")
    frame_key = [
        "station_id",
        slot_number("reading_ts", REPORTING_SECONDS).alias("slot"),
    ]
    wet = readings.filter(is_wet).select(*frame_key, mm.alias("rain_mm"))
    suspect = sensor_fault_flags(readings).filter(is_wet)
    suspect = suspect.select(
        *frame_key, lit(1).alias("suspect_readings"), mm.alias("suspect_mm")
    )
    sum_exprs = [F.sum(name).alias(name) for name in _CELL_SUMS]
    wet_sites = (
        wet.unionByName(suspect, allowMissingColumns=True)
        .fillna(0, _CELL_SUMS)
        .groupBy("station_id", "slot")
        .agg(*sum_exprs)
        .join(get_stations_with_valid_coordinates(stations), "station_id")
        .groupBy(*SITE, "slot")
        .agg(count("*").alias("gauges"), *sum_exprs)
    )
    slot = col("slot")
    nodes = with_row_number(wet_sites, ["slot", *SITE], "node").withColumn(
        "first_slot", slot
    )
    intra_frame_edges = build_spanning_edges(nodes.withColumn("last_slot", slot))
    cell_members = materialize(with_components(nodes, intra_frame_edges))
    cell_sites = cell_members.withColumns(
        {"node": col("component"), "last_slot": slot + 1}
    )
    cell_edges = materialize(
        find_adjacent_node_pairs(cell_sites).toDF("from_cell", "to_cell")
    )

    rain = col("rain_mm")
    centroid = surface_position(
        *(F.sum(rain * col(axis)) / F.sum(rain) for axis in AXES)
    )
    cells = (
        cell_members.withColumns(cartesian_m(*map(col, SITE)))
        .groupBy(col("component").alias("node"), "slot")
        .agg(
            *(
                F.round(coord, 6).alias(name)
                for name, coord in zip(SITE, centroid, strict=True)
            ),
            F.sum("gauges").alias("gauges"),
            *sum_exprs,
        )
    )
    return _with_motion(materialize(_assign_tracks(cells, cell_edges)), cell_edges)


def _assign_tracks(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each cell's track id and its number of direct predecessors and successors."""

    def compute_degree(endpoint_col: str, alias: str) -> DataFrame:
        return edges.groupBy(col(endpoint_col).alias("node")).agg(
            count("*").alias(alias)
        )

    return (
        with_components(cells, edges)
        .join(compute_degree("to_cell", "cells_before"), "node", "left")
        .join(compute_degree("from_cell", "cells_after"), "node", "left")
        .fillna(0, ["cells_before", "cells_after"])
        .select(
            col("node").alias("cell_id"),
            col("component").alias("track_id"),
            timestamp_seconds(col("slot") * REPORTING_SECONDS).alias("frame_ts"),
            *SITE,
            "gauges",
            *_CELL_SUMS,
            "cells_before",
            "cells_after",
            (col("cells_before") > 1).alias("merged"),
            (col("cells_after") > 1).alias("splits"),
        )
    )


def _with_motion(cells: DataFrame, edges: DataFrame) -> DataFrame:
    origins = (
        cells.filter(~col("splits"))
        .select("cell_id", *SITE)
        .toDF("from_cell", *NEAR_SITE)
    )
    endpoints = [col(name) for name in NEAR_SITE + SITE]
    speed = distance_m(*endpoints) * (SECONDS_PER_HOUR // REPORTING_SECONDS) / 1000
    motion = (
        edges.withColumnRenamed("to_cell", "cell_id")
        .join(origins, "from_cell")
        .join(cells.filter(~col("merged")), "cell_id")
        .select("track_id", "cell_id", *_velocity(speed, heading_deg(*endpoints)))
    )
    heading_rad = radians(coalesce("heading_deg", lit(0)))
    east, north = (
        avg(col("speed_kmh") * trig_fn(heading_rad)) for trig_fn in (sin, cos)
    )
    tracks = motion.groupBy("track_id").agg(
        *_velocity(hypot(east, north), degrees(atan2(east, north)), prefix="track_")
    )
    return cells.join(motion.drop("track_id"), "cell_id", "left").join(
        tracks, "track_id", "left"
    )


def _velocity(speed: Column, heading: Column, prefix: str = "") -> list[Column]:
    """Return rounded speed and compass heading columns. The heading is null at zero speed."""
    speed = F.round(speed, 3)
    heading = when(speed > 0, F.round(pmod(heading, lit(360)), 1) % 360)
    return [speed.alias(f"{prefix}speed_kmh"), heading.alias(f"{prefix}heading_deg")]
