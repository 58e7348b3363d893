"""Fetch feeds, write pages from successful attempts to the landing zone, and log failures."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros

from rainledger.operators.attempts import (
    DEFAULT_RETRIES,
    FEED_DAY,
    attempts_within_retry_limit,
    fetch_failures,
)
from rainledger.operators.numbering import with_row_number
from rainledger.operators.pages import compute_page_stats, deduplicate_raw_pages
from rainledger.operators.requests import explode_date_range
from rainledger.sources.feed import FeedClient
from rainledger.sources.landing import Landing
from rainledger.sources.table import Table
from rainledger.workspace import materialize, staged


def extract_range(
    client: FeedClient,
    feeds: DataFrame,
    landing: Landing,
    first_day: date,
    last_day: date,
    started_at: datetime,
    failure_log: Table | None = None,
) -> DataFrame:
    """Fetch a date range from each ``feed_id`` and ``endpoint``, and return a summary per date.

    Failed attempts land no pages, but their URL, status and response go to ``failure_log``. A date
    that exhausts its retries does not block the others: it is reported with a null ``pull_id`` and
    the ``outcome`` of its last attempt. Page ids count up from ``started_at`` in microseconds, so
    they increase across runs. A pull uses the id of its first page.
    """
    ranges = feeds.withColumns({"first_day": lit(first_day), "last_day": lit(last_day)})
    page_key = [*FEED_DAY, "attempt_no", "page_no"]
    with staged(client.fetch(explode_date_range(ranges, "feed_date"))) as fetched_pages:
        numbered_keys = with_row_number(
            fetched_pages.select(*page_key), page_key, "serial_no"
        )
        page_id = unix_micros(lit(started_at)) + col("serial_no")
        id_cols = {"page_id": page_id, "pull_id": page_id - col("page_no")}
        pages = fetched_pages.join(numbered_keys, page_key).withColumns(id_cols)
        attempts = attempts_within_retry_limit(pages, client.retries)
        if failure_log is not None:
            failure_log.insert_new(fetch_failures(attempts, pages, feeds))
        return _land_successful_pulls(attempts, pages, landing)


def extract_recorded(
    pages: DataFrame, landing: Landing, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Like :func:`extract_range`, but replay recorded pages, preserving their ids.

    A date's pulls are treated as successive attempts. A page is used only if it was requested
    with that date and the previous page's pagination token.
    """
    return _land_successful_pulls(
        attempts_within_retry_limit(pages, retries),
        deduplicate_raw_pages(pages),
        landing,
    )


def _land_successful_pulls(
    attempts: DataFrame, pages: DataFrame, landing: Landing
) -> DataFrame:
    successful_pages = pages.join(
        attempts.filter(col("reason").isNull()), "pull_id", "left_semi"
    )
    landing.append(successful_pages)

    last_attempts = attempts.filter(col("attempt") == col("last_attempt"))
    outcome = coalesce("reason", lit("complete")).alias("outcome")
    attempt_summary = last_attempts.select(
        *FEED_DAY, col("attempt").alias("attempts"), outcome
    )
    pull_stats = (
        compute_page_stats(successful_pages)
        .groupBy(*FEED_DAY, "pull_id")
        .agg(count("*").alias("pages"), F.sum("reading_count").alias("readings"))
    )
    return materialize(
        attempt_summary.join(pull_stats, FEED_DAY, "left").fillna(
            0, ["pages", "readings"]
        )
    )
