"""Pull validation. A pull is one attempt to fetch all pages of a feed for a given date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

BAD_PAGE = "bad_page"
BROKEN_CHAIN = "broken_chain"
BAD_READING = "bad_reading"
BAD_STATION = "bad_station"
REJECTION_REASONS = (BAD_PAGE, BROKEN_CHAIN, BAD_READING, BAD_STATION)

_PULL_COLUMNS = ("pull_id", "feed_id", "feed_date")
_ERROR_FLAG_COLUMNS = ("has_bad_page", "has_bad_reading", "has_bad_station")
_PAGE_IDS_PER_BUCKET = 16_384


def with_page_bucket(pages: DataFrame) -> DataFrame:
    """Add a page id bucket (``stretch``) to bound the size of window partitions within a pull."""
    return pages.withColumn("stretch", floor(col("page_id") / _PAGE_IDS_PER_BUCKET))


def validate_pulls(validated_pages: DataFrame) -> DataFrame:
    """Return one row per pull, with flags indicating which of its data can be loaded.

    A pull is ``complete`` if all pages are valid and their tokens form an unbroken chain from a
    first page to a last in ``page_id`` order. ``loads_readings`` also requires valid readings, and
    ``loads_stations`` requires valid readings and stations. ``reason`` names the first failed
    check. The chain is validated in page id buckets, so no task has to sort an entire pull.
    """
    pages = validated_pages.select(
        *_PULL_COLUMNS,
        "page_id",
        "request_token",
        "next_token",
        col("problem").isNotNull().alias("has_bad_page"),
        "has_bad_reading",
        "has_bad_station",
    ).distinct()
    links = with_page_bucket(pages).withColumn("unbroken", lit(True))
    pulls = _merge_chain_links(
        _merge_chain_links(links, *_PULL_COLUMNS, "stretch"), *_PULL_COLUMNS
    )

    has_full_chain = (
        col("unbroken") & col("request_token").isNull() & col("next_token").isNull()
    )
    is_complete = has_full_chain & ~col("has_bad_page")
    reason = (
        when(col("has_bad_page"), BAD_PAGE)
        .when(~has_full_chain, BROKEN_CHAIN)
        .when(col("has_bad_reading"), BAD_READING)
        .when(col("has_bad_station"), BAD_STATION)
    )
    return pulls.select(
        *_PULL_COLUMNS,
        is_complete.alias("complete"),
        (is_complete & ~col("has_bad_reading")).alias("loads_readings"),
        reason.isNull().alias("loads_stations"),
        reason.alias("reason"),
    )


def _merge_chain_links(links: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate each group's chain links into a single link with the same structure."""
    window = Window.partitionBy(*group_by).orderBy("page_id")
    expected_token = lag("next_token").over(window)
    is_first = row_number().over(window) == 1
    is_linked = is_first | (col("request_token") == expected_token).eqNullSafe(True)
    return (
        links.withColumn("unbroken", col("unbroken") & is_linked)
        .groupBy(*group_by)
        .agg(
            F.min("page_id").alias("page_id"),
            min_by("request_token", "page_id").alias("request_token"),
            max_by("next_token", "page_id").alias("next_token"),
            bool_and("unbroken").alias("unbroken"),
            *(bool_or(flag).alias(flag) for flag in _ERROR_FLAG_COLUMNS),
        )
    )
