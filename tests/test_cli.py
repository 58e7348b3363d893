"""End-to-end CLI tests, from store initialization to alerting."""

from datetime import date
from decimal import Decimal
from urllib.response import addinfourl

import pytest

from rainledger.cli import main
from rainledger.folders import Folder
from rainledger.queries.catalog import all_queries
from rainledger.sources import feed
from rainledger.sources.landing import Landing
from rainledger.sources.store import FETCH_FAILURES, OUTBOX, Store
from tests.rows import body, collect_sorted, make_feed_station, make_page, pages


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    """Return paths to a new store and a landing zone with one page each for May 2024 and May 2025."""
    store_dir = str(tmp_path / "store")
    landing_dir = str(tmp_path / "landing")
    body_2024 = body(
        {"2024-05-03T10:00:00": {"A": 4}}, [make_feed_station("A", "Alpha Road")]
    )
    body_2025 = body({"2025-05-01T10:00:00": {"A": 5}})
    page_rows = [
        make_page(1, body_2024, day=date(2024, 5, 3)),
        make_page(2, body_2025, pull_id=2),
    ]
    Landing(Folder(spark, landing_dir)).append(pages(spark, page_rows))
    assert main(["init", store_dir]) == 0
    return [store_dir, landing_dir]


def test_backfill_baseline_and_daily_run(spark, folders, tmp_path, capsys):
    store_dir = folders[0]
    output_dir = str(tmp_path / "alerts")
    main(["backfill", *folders, "2024-5-1", "2024-5-31"])
    main(["baseline", store_dir, "--run-time", "2025-04-02T00:15Z"])
    assert (
        main(
            [
                "daily",
                *folders,
                "--run-time",
                "2025-05-02T00:15Z",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [
        ("A", "Alpha Road", 5, Decimal("4.00"), 1)
    ]

    main(["rollup", store_dir, "2025-05-01", "2025-05-01"])
    main(["alerts", store_dir, "2025-05-20"])
    assert "Alpha Road" in capsys.readouterr().out


def test_follow_and_sql_commands(folders, capsys):
    main(["follow", *folders])
    query = "SELECT sum(value_mm) AS mm FROM hourly_totals WHERE station_id = :id"
    main(["sql", folders[0], query, "--bind", "id", "A"])
    assert "|  9|" in capsys.readouterr().out


def test_archive_and_compact_commands(spark, folders):
    main(["follow", *folders])
    assert main(["archive", folders[0], "30", "--run-time", "2025-05-02T00:15Z"]) == 0
    assert main(["compact", folders[0]]) == 0
    assert collect_sorted(Store(spark, folders[0]).readings.read(), "value_mm") == [
        (5,)
    ]


def test_backfill_finishes_then_exits_nonzero_on_fetch_failure(
    spark, folders, tmp_path, capsys
):
    feeds_path = tmp_path / "feeds.csv"
    feeds_path.write_text(
        f"feed_id,endpoint\n9,{(tmp_path / 'no-such-feed').as_uri()}\n"
    )
    fetch_args = ["--feeds", str(feeds_path), "--retry-pause", "0"]
    assert main(["backfill", *folders, "2025-05-01", "2025-05-02", *fetch_args]) == 1
    assert "2 feed date(s) could not be fetched" in capsys.readouterr().err
    assert Store(spark, folders[0]).hourly.read().count() == 1


def test_daily_run_stops_on_fetch_failure_and_completes_on_retry(
    spark, folders, tmp_path, capsys, monkeypatch
):
    # Mock the feed with a local file. Requests fail until the file exists.
    response_path = tmp_path / "answer.json"
    feeds_path = tmp_path / "feeds.csv"
    monkeypatch.setattr(
        feed,
        "urlopen",
        lambda url, timeout: addinfourl(response_path.open("rb"), {}, url, 200),
    )
    feeds_path.write_text("feed_id,endpoint\n9,https://feed.invalid\n")
    main(["backfill", *folders, "2024-5-1", "2024-5-31"])
    main(["baseline", folders[0], "--run-time", "2025-04-02T00:15Z"])
    daily_args = [
        "daily",
        *folders,
        "--run-time",
        "2025-05-02T00:15Z",
        "--feeds",
        str(feeds_path),
    ]
    store = Store(spark, folders[0])

    assert main([*daily_args, "--retry-pause", "0"]) == 1
    assert "feed 9 failed for 2025-05-01 (status)" in capsys.readouterr().err
    failures = collect_sorted(store.table(FETCH_FAILURES).read(), "attempt", "date_url")
    assert failures == [
        (n, "https://feed.invalid?date=2025-05-01") for n in (1, 2, 3, 4)
    ]
    assert (store.readings.read().count(), store.hourly.read().count()) == (2, 1)
    assert store.table(OUTBOX).read().isEmpty()
    assert collect_sorted(store.baseline.read(), "updated_at")[0][0].month == 4

    response_path.write_text(body({"2025-05-01T11:00:00": {"A": 2}}))
    assert main(daily_args) == 0
    (message,) = store.table(OUTBOX).read().collect()
    assert "Cumulative Rainfall: 7mm" in message.body_text
    assert collect_sorted(store.baseline.read(), "updated_at")[0][0].month == 5


def test_lists_and_runs_catalog_queries(spark, sample_dir, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "exceedance_alerts", sample_dir])
    assert "alert_no" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["alerts", "store", "2025-02-30"],
        ["baseline", "store", "--run-time", "2025-05-01"],
    ],
)
def test_rejects_invalid_dates_and_naive_timestamps(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
