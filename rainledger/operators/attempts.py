"""Progress and failure reasons for each fetch attempt, by feed and date.

Response bodies are decoded once. All later steps use only the small page headers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from rainledger import schemas
from rainledger.operators.pages import decode_pages, deduplicate_pages
from rainledger.operators.pulls import with_page_bucket
from rainledger.operators.requests import build_first_page_url
from rainledger.workspace import materialize

FEED_DAY = ["feed_id", "feed_date"]
DEFAULT_RETRIES = 3

_CHAIN = "chain"


def summarize_pulls(pages: DataFrame) -> DataFrame:
    """Return one row per pull, with its ``attempt`` number for that feed and date.

    ``good_pages`` counts the leading pages that are valid and have the expected request token, and
    ``last_good`` is the last of them. ``reason`` is null for a complete pull. Otherwise it is the
    ``problem`` of page ``failed_page_id``, or ``chain`` if the expected next page did not follow.
    """
    header_cols = [
        "pull_id",
        *FEED_DAY,
        "page_id",
        "request_token",
        "next_token",
        "problem",
    ]
    headers = with_page_bucket(
        materialize(decode_pages(pages).select(*header_cols).distinct())
    )
    is_good = col("stop").isNull() | (col("page_id") < col("stop.page_id"))
    page = struct("page_id", "request_token", "next_token")
    pulls = (
        headers.join(_find_first_failures(headers), "pull_id", "left")
        .groupBy("pull_id", *FEED_DAY, "stop")
        .agg(
            count_if(is_good).alias("good_pages"),
            F.min(page).alias("opening"),
            F.max(when(is_good, page)).alias("last_good"),
        )
    )
    missing_page_reason = when(col("last_good.next_token").isNotNull(), _CHAIN)
    return pulls.withColumns(
        {
            "attempt": row_number().over(
                Window.partitionBy(*FEED_DAY).orderBy("pull_id")
            ),
            "reason": coalesce("stop.fault", missing_page_reason),
            "failed_page_id": when(col("stop.fault") != _CHAIN, col("stop.page_id")),
        }
    ).drop("stop")


def attempts_within_retry_limit(
    pages: DataFrame, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return :func:`summarize_pulls` rows through the first success or the ``retries`` limit."""
    window = Window.partitionBy(*FEED_DAY)
    first_success = F.min(when(col("reason").isNull(), col("attempt")))
    cutoff = least(
        first_success.over(window), F.max("attempt").over(window), lit(1 + retries)
    )
    outcomes = summarize_pulls(pages).withColumn("last_attempt", cutoff)
    return materialize(outcomes.filter(col("attempt") <= col("last_attempt")))


def with_response(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``http_status`` and ``body`` for each row's ``page_id``, or nulls if unmatched."""
    responses = pages.select("page_id", "http_status", "body").join(
        df, "page_id", "left_semi"
    )
    return df.join(deduplicate_pages(responses), "page_id", "left")


def fetch_failures(
    outcomes: DataFrame, pages: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return failed ``outcomes`` with the request URL and the response that ended the attempt."""
    failed = outcomes.dropna(subset="reason").withColumnRenamed(
        "failed_page_id", "page_id"
    )
    enriched = with_response(materialize(failed), pages).join(feeds, "feed_id", "left")
    details = {
        "date_url": build_first_page_url("feed_date"),
        "next_token": col("last_good.next_token"),
        "error_body": col("body"),
    }
    return enriched.withColumns(details).select(*schemas.FETCH_FAILURES.names)


def _find_first_failures(headers: DataFrame) -> DataFrame:
    """Return each pull's first failed page, if any, as ``stop``. Sorts pages only per bucket."""
    cursor = struct("page_id", "next_token")
    pull_window = Window.partitionBy("pull_id").orderBy("stretch")
    prev_bucket_cursors = headers.groupBy("pull_id", "stretch").agg(
        lag(F.max(cursor)).over(pull_window).alias("carried")
    )
    bucket_window = Window.partitionBy("pull_id", "stretch").orderBy("page_id")
    prev = col("before")
    token = col("request_token")
    is_expected = when(prev.isNull(), token.isNull()).otherwise(
        token == prev["next_token"]
    )
    return (
        headers.join(prev_bucket_cursors, ["pull_id", "stretch"])
        .withColumn("before", coalesce(lag(cursor).over(bucket_window), "carried"))
        .withColumn("fault", when(is_expected, col("problem")).otherwise(_CHAIN))
        .dropna(subset="fault")
        .groupBy("pull_id")
        .agg(F.min(struct("page_id", "fault")).alias("stop"))
    )
