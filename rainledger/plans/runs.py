"""Scheduler entry points: the daily run, the backfill and the catch-up."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit

from rainledger.functions.days import Days
from rainledger.functions.localtime import yesterday_at
from rainledger.operators.alerts import build_alert_digest, exceedance_alerts
from rainledger.plans.ingest import prepared_load
from rainledger.plans.rollup import (
    rebuild_baseline,
    refresh_baseline,
    roll_up,
    roll_up_all_days,
)
from rainledger.plans.together import run_concurrently
from rainledger.sources.store import OUTBOX, RUN_LOG, Store
from rainledger.workspace import materialize

log = logging.getLogger(__name__)


class IngestIncomplete(RuntimeError):
    """Raised when required feeds are incomplete. ``pending_feeds`` lists each ``feed_id``."""

    def __init__(self, day: date, pending_feeds: DataFrame):
        sample_ids = ", ".join(
            str(feed_id) for (feed_id,) in pending_feeds.orderBy("feed_id").take(20)
        )
        super().__init__(
            f"{day} waits for {pending_feeds.count()} feed(s), among them {sample_ids}"
        )
        self.pending_feeds = pending_feeds


def backfill(
    store: Store, pages: DataFrame, first_day: date, last_day: date, run_time: datetime
) -> None:
    """Ingest and roll up a date range without publishing alerts or rebuilding the baseline.

    The rollup reads the stored readings rather than just the newly inserted ones, so a retry
    also aggregates the days loaded by an interrupted attempt.
    """
    metrics = _ingest_and_roll_up(store, pages, first_day, last_day, run_time)
    _record_run(store, "backfill", run_time, metrics, n_alerts=None)


def check_alerts(
    store: Store, day: date, baseline_before: datetime | None = None
) -> DataFrame:
    """Return the alerts for the month of ``day``, using its hourly totals and the stored baseline.

    Uses the latest baseline version that excludes that month, preferring one dated before
    ``baseline_before``. If no version qualifies, logs a warning and returns no alerts.
    """
    if not store.baseline.exists(baseline_before, without=day):
        baseline_before = None
        if not store.baseline.exists(without=day):
            log.warning(
                "no baseline ends before %s, so no station can alert", f"{day:%B %Y}"
            )
    return exceedance_alerts(
        store.hourly.read(Days.month_of(day)),
        store.baseline.read(baseline_before, without=day),
        store.stations.read(),
        day,
    )


def publish_digest(
    store: Store, alerts: DataFrame, day: date, escape_html: bool = False
) -> None:
    """Upsert the outbox digest for ``day``, or delete it if ``alerts`` is empty."""
    outbox = store.table(OUTBOX)
    digest = build_alert_digest(alerts, day, escape_html).withColumn(
        "checked_day", lit(day)
    )
    matches_day = col("checked_day") == day
    if outbox.read().filter(matches_day).isEmpty():
        outbox.append(digest)
    else:
        outbox.replace(outbox.read().filter(~matches_day).unionByName(digest))


def daily_run(
    store: Store,
    pages: DataFrame,
    run_time: datetime,
    escape_html: bool = False,
    required_feeds: DataFrame | None = None,
) -> DataFrame:
    """Ingest and roll up the previous local day, publish the digest and return the alerts.

    The baseline is refreshed if that day is the first of a month. Alerts use the baseline version
    from before ``run_time``, so a retry returns the same result even after that refresh.

    If any ``feed_id`` in ``required_feeds`` has no fully valid pull for the day, the run keeps the
    ingested data, skips the remaining steps and raises :class:`IngestIncomplete`.
    """
    day = yesterday_at(run_time)
    metrics = _ingest_and_roll_up(store, pages, day, day, run_time, required_feeds)
    alerts = materialize(check_alerts(store, day, baseline_before=run_time))
    n_alerts = alerts.count()
    log.info("%d station(s) are above their average in the month of %s", n_alerts, day)
    run_concurrently(
        store.spark,
        lambda: publish_digest(store, alerts, day, escape_html),
        lambda: _record_run(store, "daily", run_time, metrics, n_alerts),
    )
    if refresh_baseline(store, day, run_time):
        log.info("rebuilt the baseline")
    return alerts


def catch_up(store: Store, day: date, run_time: datetime) -> DataFrame:
    """Roll up all readings, rebuild the baseline and return the alerts for the month of ``day``."""
    roll_up_all_days(store, run_time)
    rebuild_baseline(store, day, run_time)
    return check_alerts(store, day)


def _ingest_and_roll_up(
    store: Store,
    pages: DataFrame,
    first_day: date,
    last_day: date,
    run_time: datetime,
    required_feeds: DataFrame | None = None,
) -> DataFrame:
    """Ingest and roll up a date range. Return metrics per day, including days with no pages."""
    log.info("ingesting %s to %s", first_day, last_day)
    with prepared_load(store, pages, first_day, last_day, run_time) as batch:
        metrics = batch.write_and_count()
        if required_feeds is not None:
            pending_feeds = materialize(batch.unsettled(required_feeds))
            if not pending_feeds.isEmpty():
                raise IngestIncomplete(last_day, pending_feeds)
    log.info("rolling up %s to %s", first_day, last_day)
    days = Days.between(first_day, last_day)
    roll_up(store, days, run_time)

    feed_date = date_add(lit(first_day), col("id").cast("int")).alias("feed_date")
    date_spine = store.spark.range(len(days), numPartitions=1).select(feed_date)
    return date_spine.join(metrics, "feed_date", "left").fillna(0)


def _record_run(
    store: Store,
    run_kind: str,
    run_time: datetime,
    metrics: DataFrame,
    n_alerts: int | None,
) -> None:
    """Upsert a run's metrics into the run log. Only a rerun with the same run time replaces them."""
    alert_count = lit(n_alerts).cast("long")
    run_cols = {
        "run_kind": lit(run_kind),
        "run_time": lit(run_time),
        "n_alerts": alert_count,
    }
    store.table(RUN_LOG).upsert(metrics.withColumns(run_cols))
