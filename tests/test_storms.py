"""Tests for storm clustering against brute force and rain cell tracking with known motion."""

from collections import Counter, defaultdict
from datetime import timedelta

from rainledger.analytics.storms import storm_tracks
from rainledger.operators.tiles import build_spanning_edges
from rainledger.queries import network
from rainledger.sources.dataset import Dataset
from tests.brute_force import find_connected_components, great_circle_metres
from tests.rows import collect_sorted, make_df, local, readings, stations

HOUR = timedelta(hours=1)
FRAME = timedelta(minutes=5)
NOON = local("2025-05-01 12:00")


def find_neighbours(dataset: Dataset) -> dict[str, list[str]]:
    sites = {
        station_id: (latitude, longitude)
        for station_id, _, latitude, longitude, _ in collect_sorted(dataset.stations)
        if abs(latitude) <= 90 and abs(longitude) <= 180
    }
    return {
        station_id: [
            other_id
            for other_id in sites
            if great_circle_metres(sites[station_id], sites[other_id]) <= 10_000
        ]
        for station_id in sites
    }


def find_event_clusters(events, neighbours, time_offsets) -> list[set]:
    """Cluster (time, station) events, linking neighbours separated by any of ``time_offsets``."""
    candidate_edges = (
        ((ts, station_id), (ts + offset, other_id))
        for ts, station_id in events
        for other_id in neighbours[station_id]
        for offset in time_offsets
    )
    return find_connected_components(
        events, (edge for edge in candidate_edges if edge[1] in events)
    )


def test_storms_match_brute_force(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    neighbours = find_neighbours(dataset)
    hours = collect_sorted(dataset.hourly.filter("value_mm >= 5"))
    heavy_rain = {
        (hour, station_id): mm
        for station_id, hour, mm, _ in hours
        if station_id in neighbours
    }
    expected = [
        (
            *min(storm),
            max(storm)[0],
            len({station_id for _, station_id in storm}),
            len(storm),
            total,
        )
        for storm in find_event_clusters(heavy_rain, neighbours, [0 * HOUR, HOUR])
        for total in [sum(heavy_rain[event] for event in storm)]
    ]
    assert collect_sorted(network.storm_clusters(spark, data_dir)) == sorted(expected)


def test_cells_and_tracks_match_brute_force(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    neighbours = find_neighbours(dataset)
    rain_by_event = Counter()
    for station_id, ts, mm, _ in collect_sorted(
        dataset.readings.filter("value_mm > 0")
    ):
        if station_id in neighbours:
            rain_by_event[ts - (ts - NOON) % FRAME, station_id] += mm

    def summarize_clusters(time_offsets) -> list[tuple]:
        clusters = find_event_clusters(rain_by_event, neighbours, time_offsets)
        return sorted(
            (
                min(cluster)[0],
                len(cluster),
                sum(rain_by_event[event] for event in cluster),
            )
            for cluster in clusters
        )

    tracks_df = network.storm_tracks(spark, data_dir)
    cells = collect_sorted(tracks_df, "frame_ts", "gauges", "rain_mm", "track_id")
    assert [cell[:3] for cell in cells] == summarize_clusters([0 * FRAME])
    cells_by_track = defaultdict(list)
    for *cell, track_id in cells:
        cells_by_track[track_id].append(cell)
    columns = (zip(*track, strict=True) for track in cells_by_track.values())
    totals = sorted(
        (min(frames), sum(gauges), sum(rain)) for frames, gauges, rain in columns
    )
    assert totals == summarize_clusters([0 * FRAME, FRAME])


def test_tracks_eastward_cell_across_date_line_through_split_and_merge(spark):
    # Gauges are 6,672 m apart, so only adjacent ones are neighbours.
    sites = {str(n): (0.0, (179.9 + 0.06 * n + 180) % 360 - 180) for n in range(5)}
    frames = [["0"], ["1"], ["2"], ["1", "3"], ["2"]]
    reading_rows = [
        (station_id, NOON + n * FRAME, 2)
        for n, station_ids in enumerate(frames)
        for station_id in station_ids
    ]
    tracks_df = storm_tracks(readings(spark, reading_rows), stations(spark, sites))
    initial, moved, splitting, east, west, merged = tracks_df.orderBy(
        "frame_ts", "longitude"
    ).collect()

    assert {cell.track_id for cell in (moved, splitting, east, west, merged)} == {
        initial.cell_id
    }
    assert (initial.speed_kmh, initial.heading_deg, initial.longitude) == (
        None,
        None,
        179.9,
    )
    assert moved.heading_deg == splitting.heading_deg == initial.track_heading_deg == 90
    assert moved.speed_kmh == splitting.speed_kmh == initial.track_speed_kmh == 80.064
    assert [cell.splits for cell in (moved, splitting, east)] == [False, True, False]
    assert (merged.merged, merged.cells_after) == (True, 0)
    assert {cell.speed_kmh for cell in (east, west, merged)} == {None}


def test_spikes_and_stuck_counters_are_tracked_and_reported_as_suspect(spark):
    stuck_readings = [("B", NOON + n * FRAME, 3) for n in range(12)]
    stations_df = stations(spark, {"A": (0.0, 0.0), "B": (0.0, 0.05), "C": (0.0, 0.1)})
    tracks_df = storm_tracks(
        readings(spark, [("A", NOON, 200), ("C", NOON, 1), *stuck_readings]),
        stations_df,
    )
    cells = collect_sorted(
        tracks_df, "frame_ts", "gauges", "rain_mm", "suspect_readings", "suspect_mm"
    )
    assert cells[:2] == [(NOON, 3, 204, 2, 203), (NOON + FRAME, 1, 3, 1, 3)]


def test_dense_network_yields_about_one_edge_per_site(spark):
    sites = [
        (n, 1.3 + n // 45 * 0.0002, 103.8 + n % 45 * 0.0002, 7, 8) for n in range(2000)
    ]
    schema = (
        "node long, latitude double, longitude double, first_slot long, last_slot long"
    )
    edges = collect_sorted(
        build_spanning_edges(make_df(spark, schema, sites)).distinct()
    )
    assert len(edges) < 2 * len(sites)
    assert len(find_connected_components(range(2000), edges)) == 1
