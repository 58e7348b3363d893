"""Load rain-gauge feeds, roll them up, check for alerts and run analyses."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainledger import schemas
from rainledger.folders import Folder
from rainledger.functions.days import Days
from rainledger.functions.localtime import today_at, yesterday_at
from rainledger.operators.alerts import rank_alerts
from rainledger.plans import bootstrap, rollup, runs, upkeep
from rainledger.plans.extract import extract_range
from rainledger.plans.sql import run_sql
from rainledger.queries.catalog import all_queries
from rainledger.session import build_session
from rainledger.sources.dataset import Dataset
from rainledger.sources.feed import FeedClient
from rainledger.sources.landing import Landing
from rainledger.sources.store import FETCH_FAILURES, Store
from rainledger.streaming.ingest import start_page_ingest

Options = argparse.Namespace

_MAX_FAILURES_SHOWN = 20


class FetchError(RuntimeError):
    """Some dates could not be fetched. Everything else has been loaded."""


def _init(spark: SparkSession, options: Options) -> DataFrame | None:
    """Create a store: empty, on top of exported tables, or holding a checked copy of them."""
    store = Store.create(spark, options.store, options.snapshot)
    if not options.copy:
        return None
    data = Dataset(spark, options.copy)
    bootstrap.import_tables(store, data.readings, data.hourly, data.stations)
    return bootstrap.compute_store_inventory(store)


def _daily(spark: SparkSession, options: Options) -> DataFrame:
    """Load yesterday, roll it up, put any alerts in the outbox, and refresh the baseline if due."""
    store = Store(spark, options.store)
    day = yesterday_at(options.run_time)
    landing, _ = _fetch(store, options, day, day)
    required = _read_feeds(spark, options)
    alerts = runs.daily_run(
        store, landing.read(), options.run_time, options.escape_html, required
    )
    return rank_alerts(alerts)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load and roll up a range of past days."""
    store = Store(spark, options.store)
    landing, failures = _fetch(store, options, options.first_day, options.last_day)
    runs.backfill(
        store, landing.read(), options.first_day, options.last_day, options.run_time
    )
    if failures:
        raise FetchError(
            f"{failures} feed date(s) could not be fetched; all others were loaded"
        )


def _read_feeds(spark: SparkSession, options: Options) -> DataFrame | None:
    if not options.feeds:
        return None
    return spark.read.csv(options.feeds, schemas.FEEDS, header=True, mode="FAILFAST")


def _fetch(
    store: Store, options: Options, first: date, last: date
) -> tuple[Landing, int]:
    """The landing folder after fetching any listed feeds into it, and how many dates failed."""
    landing = Landing(Folder(store.spark, options.landing))
    feeds = _read_feeds(store.spark, options)
    if feeds is None:
        return landing, 0
    client = FeedClient(
        connections=options.connections, pause_seconds=options.retry_pause
    )
    failure_log = store.table(FETCH_FAILURES)
    report = extract_range(
        client, feeds, landing, first, last, datetime.now(UTC), failure_log
    )
    failed = report.filter(col("pull_id").isNull())
    for row in failed.orderBy("feed_date", "feed_id").take(_MAX_FAILURES_SHOWN):
        failure = f"feed {row.feed_id} failed for {row.feed_date} ({row.outcome})"
        print(f"rainledger: {failure}; see {failure_log.folder.path}", file=sys.stderr)
    return landing, failed.count()


def _follow(spark: SparkSession, options: Options) -> None:
    """Load and roll up pages as they land, resuming where the last call stopped."""
    pages = Landing(Folder(spark, options.landing)).stream()
    start_page_ingest(
        Store(spark, options.store), pages, options.every
    ).awaitTermination()


def _rollup(spark: SparkSession, options: Options) -> None:
    """Recompute the hourly totals of a range of days from the stored readings."""
    days = Days.between(options.first_day, options.last_day)
    rollup.roll_up(Store(spark, options.store), days, options.run_time)


def _baseline(spark: SparkSession, options: Options) -> None:
    """Rebuild the monthly baseline now, as is needed after a first backfill."""
    store = Store(spark, options.store)
    rollup.rebuild_baseline(store, today_at(options.run_time), options.run_time)


def _archive(spark: SparkSession, options: Options) -> None:
    """Move the readings before the last full days kept to the archive, after summing them."""
    upkeep.archive_expired(
        Store(spark, options.store), options.run_time, options.days_kept
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files that loads have left in the readings table."""
    upkeep.compact(Store(spark, options.store).readings)


def _alerts(spark: SparkSession, options: Options) -> DataFrame:
    """List the stations above their average in the month of a day."""
    return rank_alerts(runs.check_alerts(Store(spark, options.store), options.day))


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run SQL over the stored tables."""
    return run_sql(Store(spark, options.store), options.text, dict(options.bind))


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return all_queries()[options.name](spark, options.data_dir)


def _day(text: str) -> date:
    return datetime.strptime(text, "%Y-%m-%d").date()


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    if instant.utcoffset() is None:
        raise argparse.ArgumentTypeError(f"{text} needs an offset, such as Z or +08:00")
    return instant


def _parser() -> argparse.ArgumentParser:
    store, landing, days, clock, feeds, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument("store", help="folder of the store")
    landing.add_argument("landing", help="folder in which fetched pages land")
    days.add_argument("first_day", type=_day)
    days.add_argument("last_day", type=_day)
    clock.add_argument(
        "--run-time", type=_instant, default=datetime.now(UTC), help="default: now"
    )
    feeds.add_argument(
        "--feeds", help="CSV of feed_id,endpoint to fetch before loading"
    )
    feeds.add_argument("--connections", type=int, default=FeedClient.connections)
    feeds.add_argument(
        "--retry-pause", type=float, default=FeedClient.pause_seconds, metavar="S"
    )
    result.add_argument(
        "--output", help="new folder for the whole result; else a preview is shown"
    )

    parser = argparse.ArgumentParser(prog="rainledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        command = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        command.set_defaults(run=run)
        return command

    origin = add(_init, store, result).add_mutually_exclusive_group()
    origin.add_argument(
        "--snapshot", metavar="DIR", help="exported tables to read in place"
    )
    origin.add_argument(
        "--copy", metavar="DIR", help="exported tables to check and copy"
    )
    daily = add(_daily, store, landing, clock, feeds, result)
    daily.add_argument(
        "--escape-html", action="store_true", help="escape names in the HTML body"
    )
    add(_backfill, store, landing, days, clock, feeds)
    add(_follow, store, landing).add_argument(
        "--every", help='keep running, e.g. "1 minute"'
    )
    add(_rollup, store, days, clock)
    add(_baseline, store, clock)
    add(_archive, store, clock).add_argument("days_kept", type=int)
    add(_compact, store)
    add(_alerts, store, result).add_argument("day", type=_day)
    sql = add(_sql, store, result)
    sql.add_argument("text")
    sql.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query = add(_query, result)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(arguments)
    if options.run is None:
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)
    try:
        rows = options.run(build_session(), options)
    except (FetchError, runs.IngestIncomplete) as error:
        print(f"rainledger: {error}", file=sys.stderr)
        return 1
    if rows is not None and options.output:
        rows.write.parquet(options.output)
    elif rows is not None:
        rows.show(truncate=60)
    return 0
