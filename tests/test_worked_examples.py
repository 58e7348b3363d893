"""Tests for query edge cases using small inputs and hand-calculated expected results."""

import math
from datetime import date

import pytest

from rainledger.queries.catalog import all_queries
from tests.rows import (
    OLD_TIMESTAMP,
    MAY_DAY,
    body,
    collect_sorted,
    make_feed_station,
    make_page,
    add_old_timestamp,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given hourly totals, readings, station sites and other tables."""

    def run_query(name, hours=(), readings=(), sites=None, **tables):
        stations = [
            (station_id, station_id, *site, OLD_TIMESTAMP)
            for station_id, site in (sites or {}).items()
        ]
        tables |= {
            "hourly_totals": add_old_timestamp(hours),
            "gauge_readings": add_old_timestamp(readings),
        }
        return all_queries()[name](
            spark, write_dataset(tmp_path, stations=stations, **tables)
        )

    return run_query


def may(day: int) -> date:
    return MAY_DAY.replace(day=day)


def test_rain_event_ends_after_six_dry_hours_but_not_five(run):
    totals = {0: 2, 6: 3, 9: -9, 13: 1}
    hours = [("A", f"2025-05-01 {hour:02}:00", mm) for hour, mm in totals.items()]
    actual = collect_sorted(
        run("rain_events", hours), "total_mm", "wet_hours", "dry_hours_before"
    )
    assert actual == [(1, 1, 6), (5, 2, None)]


def test_missing_day_ends_spell(run):
    totals = {1: 1, 2: 4, 3: 1, 4: 0, 5: -2, 6: 0, 8: 0, 9: 0}
    spells_df = run(
        "wet_dry_spells", [("A", str(may(day)), mm) for day, mm in totals.items()]
    )
    actual = collect_sorted(spells_df, "start_day", "end_day", "is_wet", "total_mm")
    assert actual == [(may(1), may(3), True, 6), (may(4), may(6), False, -2)]


def test_soil_wetness_is_capped_and_decays_over_missing_days(run):
    wetness_df = run(
        "soil_wetness_index", [("A", "2025-05-01", 400), ("A", "2025-05-03", 10)]
    )
    actual = [mm for _, mm in collect_sorted(wetness_df, "local_day", "wetness_mm")]
    assert actual == pytest.approx([150, 135, 131.5])


def test_seasonal_trend_is_median_slope_of_completed_months(run):
    totals = {"2020-01": 10, "2021-01": 10, "2024-01": 22}
    totals |= {"2023-05": 9, "2024-05": 8, "2025-05": 99}
    trend_df = run(
        "seasonal_trend", [("A", f"{month}-09", mm) for month, mm in totals.items()]
    )
    # The slopes are 0, 3 and 4 in January, and -1 in May.
    assert collect_sorted(trend_df, "pairs", "kendall_s", "slope_mm_per_year") == [
        (4, 1, 1.5)
    ]


def test_return_levels_use_only_complete_years(run):
    annual_maxima = {2020: 10, 2021: 20, 2022: 30}
    hours = [
        ("A", f"{y}-{month:02}-01", mm)
        for y, mm in annual_maxima.items()
        for month in range(1, 13)
    ]
    fit = run("return_levels", [*hours, ("A", "2023-01-01", 500)]).first()
    actual = (fit.years, fit.scale_mm, fit.location_mm, fit.level_10y_mm)
    assert actual == pytest.approx((3, 7.797, 15.499, 33.046), abs=0.001)


def test_flagging_dry_gauge_requires_three_neighbours_with_high_median_rainfall(run):
    sites = {station_id: (0.0, 0.01 * n) for n, station_id in enumerate("ABCDE")} | {
        "FAR": (0.0, 0.2)
    }
    first_day_totals = {"A": -9, "B": 2, "C": 9, "D": 11, "E": 12, "FAR": 0}
    hours = [
        (station_id, "2025-05-01", mm) for station_id, mm in first_day_totals.items()
    ]
    hours += [
        (station_id, "2025-05-02", mm)
        for station_id, mm in {"A": 0, "B": 50, "C": 50}.items()
    ]
    assert collect_sorted(run("neighbour_check", hours, sites=sites)) == [
        ("A", MAY_DAY, 0, 4, 10.0)
    ]


def test_missing_day_is_imputed_by_inverse_square_distance(run):
    sites = {"A": (0.0, 0.0), "B": (0.0, 0.01), "C": (0.0, -0.02)}
    hours = [("A", "2025-05-01", 1), ("A", "2025-05-04", 1)]
    hours += [("B", "2025-05-02", 10), ("C", "2025-05-02", 20)]
    imputed = collect_sorted(run("missing_day_fill", hours, sites=sites))
    assert imputed == [("A", may(2), 2, pytest.approx(12)), ("A", may(3), 0, None)]


def test_grid_interpolation_uses_gauges_on_both_sides_of_date_line(run):
    sites = {"A": (0.0, 179.99), "B": (0.0, -179.98)}
    grid_df = run(
        "rain_map_grid", [("A", "2025-05-01", 10), ("B", "2025-05-31", 20)], sites=sites
    )
    point = grid_df.filter("lat_index = 0 AND lon_index = -9000").first()
    assert (point.station_count, point.rain_mm) == (2, pytest.approx(12))


def test_clustered_gauges_do_not_bias_areal_rainfall(run):
    # Two equal coverage circles. B is co-located with A and is only used when A has no data.
    sites = {"A": (0.0, 0.0), "B": (0.0, 0.0), "C": (0.0, 1.0), "OFF": (95.0, 0.0)}
    totals = {
        1: {"A": 10, "B": 90, "C": 20, "OFF": 5},
        2: {"B": 6, "C": -9},
        3: {"C": 4},
    }
    hours = [
        (station_id, str(may(day)), mm)
        for day, day_totals in totals.items()
        for station_id, mm in day_totals.items()
    ]
    listing_page = make_page(
        1,
        body(
            listing=[make_feed_station(station_id, station_id) for station_id in sites]
        ),
    )
    actual = collect_sorted(
        run("areal_rainfall", hours, sites=sites, feed_pages=[listing_page])
    )
    points_per_circle = sum(
        math.hypot(x, y) * 2223.9 <= 10_000 for x in range(-5, 6) for y in range(-5, 6)
    )
    expected = [(1, 3, 15), (2, 2, 3), (3, 1, 4)]
    assert actual == [
        (1, may(day), n, 2 * points_per_circle, pytest.approx(mm))
        for day, n, mm in expected
    ]


def test_load_audit_accounts_for_every_row(run):
    noon = "2025-05-01T12:00:00"
    later = "2025-05-01T12:05:00"
    raw_rows = [(1, 1, "A", 9.0, later), (2, 1, None, 1.0, noon)]
    raw_rows += [
        (3, 2, "A", 1.4, noon),
        (4, 2, "A", 2.0, later),
        *[(5, 2, "A", 2.5, later)] * 2,
    ]
    incoming_rows = [(*row, OLD_TIMESTAMP) for row in raw_rows]
    audit_df = run(
        "load_audit", readings=[("A", noon, 1)], incoming_readings=incoming_rows
    )
    columns = (
        "row_count",
        "rejected",
        "already_stored",
        "inserted",
        "repeated",
        "conflicting",
    )
    assert collect_sorted(audit_df, *columns) == [
        (2, 2, 0, 0, 0, 0),
        (3, 0, 1, 1, 1, 1),
    ]


PULLS = [
    make_page(1, None, pull_id=1, status=500),
    make_page(2, body(), pull_id=2),
    make_page(3, body(token="lost"), pull_id=3, day=may(2)),
]
REQUESTS = [
    (1, 1, "backfill", "https://old.invalid", OLD_TIMESTAMP, "2025-5-1", "2025-5-4"),
    (2, 1, "backfill", "https://new.invalid", OLD_TIMESTAMP, "2025-5-4", "2025-5-1"),
]


def test_request_coverage_counts_fetched_failed_and_untried_days(run):
    coverage_df = run("request_coverage", feed_pages=PULLS, run_requests=REQUESTS)
    columns = (
        "request_id",
        "days_asked",
        "days_fetched",
        "days_failed",
        "days_untried",
    )
    assert collect_sorted(coverage_df, *columns) == [(1, 4, 1, 1, 2), (2, 0, 0, 0, 0)]


def test_feed_reliability_aggregates_pull_outcomes(run):
    assert collect_sorted(run("feed_reliability", feed_pages=PULLS)) == [
        (1, 2, 1, 3, 1, 1, 0, 0)
    ]


def test_failure_log_includes_url_and_response(run):
    # These two page IDs fall into different ID buckets.
    failed_pull_pages = [
        make_page(4, body(token="t"), 4),
        make_page(90_000, "slow down", 4, "t", status=429),
    ]
    log_df = run(
        "fetch_failure_log", feed_pages=PULLS + failed_pull_pages, run_requests=REQUESTS
    )
    url = "https://new.invalid?date=2025-05-0"
    assert collect_sorted(log_df) == [
        (1, 1, may(1), 1, 0, f"{url}1", None, "status", 500, None),
        (3, 1, may(2), 1, 1, f"{url}2", "lost", "chain", None, None),
        (4, 1, may(1), 3, 1, f"{url}1", "t", "status", 429, "slow down"),
    ]


def test_replayed_alert_persists_over_missing_days_until_negative_code(run):
    totals = {"2024-05-09": 5, "2025-05-02": 5, "2025-05-10": 1, "2025-05-20": -3}
    hours = [("A", day, mm) for day, mm in totals.items()]
    replayed_df = run("alert_history_replay", hours, sites={"A": (1.0, 103.0)})
    alerts = collect_sorted(
        replayed_df, "first_alert_day", "total_at_alert", "alert_days"
    )
    assert alerts == [(may(10), 6, 10)]


def test_position_audit_classifies_each_problem(run):
    sites = {
        "A": (1.0, 103.0),
        "B": (1.0, 103.0),
        "C": (1.01, 103.0),
        "D": (2.0, 103.0),
    }
    audit_df = run(
        "station_position_audit", sites=sites | {"E": (103.0, 1.0), "F": (200.0, 0.0)}
    )
    problems = dict(collect_sorted(audit_df, "station_id", "problem"))
    colocated = dict.fromkeys("AB", "shared_spot")
    assert problems == colocated | {"D": "isolated", "E": "swapped", "F": "off_earth"}


def test_duplicate_gauges_match_on_most_rainy_days_and_more_than_once_even_in_light_rain(
    run,
):
    totals = {"A": [1, 2, 3, 4], "TWIN": [1, 2, 9], "HALF": [1, 2, 0, 0]}
    readings = [
        (station_id, str(may(n)), mm)
        for station_id in totals
        for n, mm in enumerate(totals[station_id], 1)
    ]
    readings += [
        (station_id, f"2025-05-09 00:0{n}", 1)
        for station_id in ("A", "ONCE")
        for n in range(8)
    ]
    assert collect_sorted(run("duplicate_gauges", readings=readings)) == [
        ("TWIN", "A", 3, 2)
    ]


def test_alert_fault_check_only_evaluates_known_stations_with_history(run):
    history = [
        (station_id, "2024-05-09", 10) for station_id in ("SPIK", "CODE", "ANON")
    ]
    readings = [
        (station_id, "2025-05-02", 80) for station_id in ("SPIK", "ANON", "NEW")
    ]
    readings += [("CODE", "2025-05-02", 20), ("CODE", "2025-05-03", -99)]
    sites = dict.fromkeys(("SPIK", "CODE", "NEW"), (1.0, 103.0))
    verdicts_df = run("alert_fault_check", history, readings, sites)
    assert dict(collect_sorted(verdicts_df, "station_id", "verdict")) == {
        "ANON": "unknown_station",
        "CODE": "missed_alert",
        "NEW": "no_history",
        "SPIK": "false_alert",
    }


def test_gauge_missing_data_while_neighbours_report_ranks_first(run):
    sites = {"A": (1.0, 103.0), "B": (1.01, 103.0), "LONE": (5.0, 103.0)}
    days = {"A": (1, 3), "B": (1, 2, 3), "LONE": (1, 3)}
    readings = [
        (station_id, f"{may(n)} 0{h}:00", 0)
        for station_id in days
        for n in days[station_id]
        for h in range(9)
    ]
    scores_df = run("gauge_anomaly_scores", readings=readings, sites=sites)
    columns = ("inspection_rank", "station_id", "local_day", "readings", "main_cause")
    ranked = collect_sorted(scores_df, *columns)
    assert len(ranked) == 8
    assert ranked[0] == (1, "A", may(2), 0, "reporting")


def test_kriging_with_single_gauge_returns_null_standard_deviation(run):
    rain_map_df = run(
        "kriged_rain_map", [("A", "2025-05-01", 7)], sites={"A": (1.05, 103.05)}
    )
    assert collect_sorted(rain_map_df, "rain_mm", "std_mm") == [(7, None)] * 4
