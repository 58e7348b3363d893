"""Resolve daily and backfill requests into the dates and URLs to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    dayofmonth,
    explode,
    least,
    lit,
    max_by,
    replace,
    sequence,
    url_encode,
    when,
)

from rainledger.functions import localtime
from rainledger.functions.parsing import parse_date

DAILY = "daily"
BACKFILL = "backfill"

_DAYS_PER_CHUNK = 512


def parse_request_ranges(requests: DataFrame) -> DataFrame:
    """Add each request's ``first_day`` and ``last_day``, or null where they cannot be parsed."""

    def resolve_date(text_col: str) -> Column:
        run_kind = col("run_kind")
        daily_date = when(run_kind == DAILY, localtime.processed_day("triggered_at"))
        return daily_date.when(run_kind == BACKFILL, parse_date(col(text_col)))

    return requests.withColumns(
        {"first_day": resolve_date("start_text"), "last_day": resolve_date("end_text")}
    )


def get_invalid_backfills(requests: DataFrame) -> DataFrame:
    """Return the backfill requests with a missing or unparseable date, unchanged."""
    backfills = parse_request_ranges(requests.filter(col("run_kind") == BACKFILL))
    has_invalid_date = col("first_day").isNull() | col("last_day").isNull()
    return backfills.filter(has_invalid_date).select(*requests.columns)


def explode_date_range(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each row to one row per date from ``first_day`` to ``last_day``, as ``output_col``.

    Reversed or open-ended ranges produce no rows. Long ranges are split into chunks and
    repartitioned across the cluster before being exploded.
    """
    max_offset = datediff("last_day", "first_day")
    chunks = ranges.filter(max_offset >= 0).withColumn(
        "chunk", explode(sequence(lit(0), max_offset, lit(_DAYS_PER_CHUNK)))
    )
    chunk_end = least(max_offset, col("chunk") + (_DAYS_PER_CHUNK - 1))
    return (
        chunks.repartition(ranges.sparkSession.sparkContext.defaultParallelism)
        .withColumn("offset", explode(sequence("chunk", chunk_end)))
        .select(*ranges.columns, date_add("first_day", "offset").alias(output_col))
    )


def build_first_page_url(date_col: str) -> Column:
    """Build the URL of a date's first page from the request's ``endpoint``."""
    return concat("endpoint", lit("?date="), localtime.format_iso_date(date_col))


def build_page_query_string(date_col: str, token: Column) -> Column:
    """Build a page's query string from the date and the pagination token, if any."""
    encoded_token = url_encode(token)
    # url_encode uses form encoding, so convert its output to URL percent-encoding.
    for form_encoded, url_encoded in {"+": "%20", "*": "%2A", "%7E": "~"}.items():
        encoded_token = replace(encoded_token, lit(form_encoded), lit(url_encoded))
    date_query = concat(lit("?date="), localtime.format_iso_date(date_col))
    return concat_ws("&paginationToken=", date_query, encoded_token)


def get_latest_endpoints(requests: DataFrame) -> DataFrame:
    """Return the ``endpoint`` of the latest request for each feed."""
    return requests.groupBy("feed_id").agg(
        max_by("endpoint", "request_id").alias("endpoint")
    )


def build_date_spine(requests: DataFrame) -> DataFrame:
    """Return one row per backfill request and date, with the URL of its first page."""
    backfills = parse_request_ranges(requests.filter(col("run_kind") == BACKFILL))
    url = build_first_page_url("feed_date")
    request_dates = explode_date_range(backfills, "feed_date")
    return request_dates.select(
        "request_id", "feed_date", "feed_id", url.alias("request_url")
    )


def build_daily_run_calendar(requests: DataFrame) -> DataFrame:
    """Return the processed day, month to check and baseline refresh flag for each daily run."""
    day = localtime.processed_day("triggered_at")
    return requests.filter(col("run_kind") == DAILY).select(
        "request_id",
        day.alias("processed_day"),
        localtime.month_start(day).alias("month_start"),
        localtime.next_month_start(day).alias("next_month_start"),
        localtime.month_label(day).alias("month_label"),
        (dayofmonth(day) == 1).alias("refreshes_baseline"),
    )
