"""Test the physical plan properties that queries need to perform well at scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest

from rainledger import workspace
from rainledger.analytics.spatial import missing_day_fill, neighbour_check
from rainledger.functions.days import Days
from rainledger.operators.deliveries import validate_readings, filter_valid_rows
from rainledger.operators.pages import validate_pages
from rainledger.queries.catalog import all_queries
from rainledger.sources.dataset import Dataset
from tests.rows import MAY_DAY, hours, readings, stations


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Provide a function returning the plans of a query and every intermediate table it writes."""
    plans, write_table = [], workspace.write_table

    def record_plan_and_write(df, folder):
        plans.append(get_query_plan(df))
        return write_table(df, folder)

    monkeypatch.setattr(workspace, "write_table", record_plan_and_write)
    return lambda name: get_query_plan(
        all_queries()[name](spark, sample_dir)
    ) + "".join(plans)


def test_read_prunes_partitions_outside_date_range(spark, store, tmp_path):
    store.readings.append(
        readings(spark, [("A", "2025-05-01", 1), ("A", "2025-05-02", 2)])
    )
    # Corrupt the excluded partition's file so the read fails if it is opened.
    (excluded_file,) = tmp_path.rglob("*=2025-05-02/*.parquet")
    excluded_file.write_bytes(b"not Parquet")
    assert store.readings.read(Days.between(date(2025, 4, 1), MAY_DAY)).count() == 1


@pytest.mark.parametrize("name", ["alert_projection", "parameterized_report"])
def test_time_filters_are_pushed_down_and_unused_columns_are_pruned(plan, name):
    plan_text = plan(name)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(hour_ts.*LessThan\(hour_ts", plan_text
    )
    assert not re.search(r"ReadSchema: .*(updated_at|latitude)", plan_text)


def test_json_bodies_and_timestamps_are_parsed_once(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    loadable_df = validate_pages(dataset.feed_pages).filter(
        "problem IS NULL AND NOT has_bad_reading"
    )
    assert get_query_plan(loadable_df).count("from_json") == 1
    assert (
        get_query_plan(
            filter_valid_rows(validate_readings(dataset.incoming_readings))
        ).count("RLIKE")
        == 1
    )


def test_stored_readings_are_not_broadcast_even_when_small(plan):
    assert "Broadcast" not in plan("anti_join_new_keys")


def test_top_five_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("wettest_stations_per_day"))


@pytest.mark.parametrize(
    "name",
    [
        "exceedance_alerts",
        "alert_history_replay",
        "request_coverage",
        "reading_gaps",
        "peak_intensity",
        "drought_index",
        "nearest_stations",
        "approx_active_stations",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan, name):
    assert not re.findall(
        r"Cartesian|NestedLoop|SinglePartition|Python|InArrow", plan(name)
    )


def test_alert_count_does_not_use_collect_list(plan):
    assert "collect_list" not in plan("alert_count")


@pytest.mark.parametrize("name", ["feed_extract", "feed_scan", "feed_paginate"])
def test_feed_queries_do_not_use_python_udfs(plan, name):
    assert not re.findall(r"Python|InArrow", plan(name))


def test_neighbour_check_does_not_partition_by_day_alone(plan):
    assert not re.search(
        r"hashpartitioning\(local_day#\d+, \d+\)", plan("neighbour_check")
    )


@pytest.mark.parametrize("analysis", [neighbour_check, missing_day_fill])
def test_daily_rows_are_not_shuffled_to_tiles_individually(
    spark, monkeypatch, analysis
):
    shuffle_counts = []
    write_table = workspace.write_table

    def record_shuffle_count_and_write(df, folder):
        shuffle_counts.append(count_shuffled_rows(df))
        return write_table(df, folder)

    monkeypatch.setattr(workspace, "write_table", record_shuffle_count_and_write)
    network = {f"S{index}": (1.3, 103.8 + index / 1000) for index in range(8)}
    totals = [
        (station, f"{MAY_DAY + timedelta(day)} 12:00", 20 if day == index else 0)
        for index, station in enumerate(network)
        for day in range(300)
        if day != 100 + index
    ]
    result_df = analysis(hours(spark, totals), stations(spark, network))
    assert result_df.count() == len(network)
    # Each station-day is shuffled three times: to aggregate, join its site and find matching days.
    assert (
        len(totals)
        <= sum(shuffle_counts) + count_shuffled_rows(result_df)
        < 3.2 * len(totals)
    )
