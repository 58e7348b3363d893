"""Test distributed operators against brute-force results on skewed and edge-case inputs."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc

from rainledger.analytics.spatial import missing_day_fill, neighbour_check
from rainledger.operators.components import with_components
from rainledger.operators.neighbours import nearest_stations
from rainledger.operators.numbering import with_row_number
from rainledger.operators.quantiles import compute_exact_percentiles
from rainledger.operators.tiles import compute_neighbourhood_sums
from tests.brute_force import find_connected_components, great_circle_metres
from tests.rows import MAY_DAY, collect_sorted, make_df, hours, stations


def make_skewed_network() -> dict[str, tuple[float, float]]:
    """Generate stations with a third co-located and the rest in clusters of widely varying size."""
    rng = random.Random(3)
    sites = [(1.3, 103.8)] * 70
    for latitude, longitude, spread in [
        (1.3, 103.8, 1e-5),
        (1.3, 103.8, 0.2),
        (0, 180, 0.1),
    ]:
        offsets = [(rng.gauss(0, spread), rng.gauss(0, spread)) for _ in range(35)]
        sites += [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]
    sites += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(15)]
    sites += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20)]
    rng.shuffle(sites)
    return {f"S{index:03}": site for index, site in enumerate(sites)}


@pytest.mark.parametrize(
    "network",
    [
        make_skewed_network(),
        {"A": (0.0, 0.0), "B": (0.0, 180.0), "C": (0.0, 0.0)},
        {"A": (5.0, 5.0)},
    ],
    ids=["uneven", "antipodes", "alone"],
)
def test_nearest_stations_are_exact(spark, network):
    expected = []
    for station, site in sorted(network.items()):
        candidates = [
            (great_circle_metres(site, coords), key)
            for key, coords in network.items()
            if key != station
        ]
        for rank, (distance, neighbour) in enumerate(sorted(candidates)[:3], start=1):
            expected.append((station, rank, neighbour, distance))
    assert collect_sorted(nearest_stations(stations(spark, network), 3)) == expected


@pytest.fixture(scope="module")
def patchy_rain():
    """Return the skewed network and its daily totals, complete only on the first and last days."""
    network = make_skewed_network()
    rng = random.Random(4)
    totals = {
        (station, MAY_DAY + timedelta(day)): rng.choice(
            [0] * (1 + 3 * (day % 3)) + [10, 13, 28]
        )
        for station in network
        for day in range(7)
        if day in (0, 6) or rng.random() < 0.7
    }
    return network, totals


def run_analysis(spark, analysis, network, totals):
    rows = [(station, f"{day} 12:00", mm) for (station, day), mm in totals.items()]
    return collect_sorted(analysis(hours(spark, rows), stations(spark, network)))


def find_nearby_reports(network, totals, station, day) -> list[tuple[int, int]]:
    """Return (distance, total) for all other stations within 10 km that reported on ``day``."""
    others = [other for other in network if other != station and (other, day) in totals]
    reports = [
        (great_circle_metres(network[station], network[key]), totals[key, day])
        for key in others
    ]
    return [(distance_m, mm) for distance_m, mm in reports if distance_m <= 10_000]


def test_medians_count_each_neighbour_once(spark, patchy_rain):
    network, totals = patchy_rain
    expected = []
    for (station, day), total in sorted(totals.items()):
        neighbour_totals = [
            mm for _, mm in find_nearby_reports(network, totals, station, day)
        ]
        if len(neighbour_totals) >= 3:
            median = statistics.median(neighbour_totals)
            if min(total, median) == 0 and max(total, median) >= 10:
                expected.append((station, day, total, len(neighbour_totals), median))
    assert len(expected) > 100
    assert run_analysis(spark, neighbour_check, network, totals) == expected


def test_estimates_weight_each_neighbour_once(spark, patchy_rain):
    network, totals = patchy_rain
    imputed = run_analysis(spark, missing_day_fill, network, totals)
    all_keys = {
        (station, MAY_DAY + timedelta(day)) for station in network for day in range(7)
    }
    assert [row[:2] for row in imputed] == sorted(all_keys - set(totals))
    for station, day, donor_count, estimate in imputed:
        reports = find_nearby_reports(network, totals, station, day)
        weights = [max(distance_m, 1) ** -2 for distance_m, _ in reports]
        mean = statistics.fmean([mm for _, mm in reports], weights) if reports else None
        assert (donor_count, estimate) == (len(reports), pytest.approx(mean))


@pytest.fixture
def small_batches(spark):
    """Return a session with a small Arrow batch size, so each site's days span multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


def test_medians_are_independent_of_batch_size(spark, small_batches, patchy_rain):
    expected = run_analysis(spark, neighbour_check, *patchy_rain)
    assert run_analysis(small_batches, neighbour_check, *patchy_rain) == expected


def test_unsorted_input_produces_one_sum_per_site_and_day(small_batches):
    rng = random.Random(6)
    sites = [*make_skewed_network().values(), (0.0, 0.0), (-0.0, 0.0)]
    rows = [
        (*site, MAY_DAY + timedelta(day), rng.choice([None, 0, 3, 2**40]))
        for site in sites
        for day in (-30_000, 0, 1, 300)
        if day == 0 or rng.random() < 0.7
    ]
    rng.shuffle(rows)

    def sum_within_radius(site, day):
        same_day = (row for row in rows if row[2] == day)
        return sum(
            row[3] or 0
            for row in same_day
            if great_circle_metres(site, row[:2]) <= 10_000
        )

    expected = [
        (*key, sum_within_radius(key[:2], key[2]))
        for key in sorted({row[:3] for row in rows})
    ]
    daily_df = make_df(
        small_batches,
        "latitude double, longitude double, local_day date, mm long",
        rows,
    )
    assert (
        collect_sorted(compute_neighbourhood_sums(daily_df, {"mm": col("mm")}))
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), k=600)
    edges = list(zip(nodes[:200], nodes[1:200]))
    edges += [(nodes[200], spoke) for spoke in nodes[200:400]] * 2
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(90)]
    components_df = with_components(
        make_df(spark, "node long", zip(nodes)),
        make_df(spark, "a long, b long", edges),
        edges_per_task,
    )
    groups = find_connected_components(nodes, edges)
    assert dict(collect_sorted(components_df)) == {
        node: min(group) for group in groups for node in group
    }


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(1_000).withColumn("tie", col("id") % 2)
    numbered_df = with_row_number(df, ["tie", desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 1
    expected = [*range(998, -1, -2), *range(999, 0, -2)]
    assert collect_sorted(numbered_df, "position", "id") == list(
        enumerate(expected, start=1)
    )


def test_percentiles_are_exact_across_buckets_and_ties(spark):
    rng = random.Random(9)
    groups = {
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(2_000)],
        "tied": [4_095] * 50 + [4_096] * 50,
        "lone": [-1],
    }
    df = make_df(
        spark, "key string, value long", [(k, v) for k in groups for v in groups[k]]
    )
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    assert collect_sorted(
        compute_exact_percentiles(df, "key", "value", percentiles)
    ) == sorted(
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    )
