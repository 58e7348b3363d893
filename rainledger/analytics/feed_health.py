"""Feed health metrics: request coverage, reliability, revisions and JSON field profiling."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode_outer,
    inline,
    lit,
    min_by,
    pandas_udf,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from rainledger.functions.json_text import field_paths
from rainledger.operators.pages import (
    HTTP_OK,
    READING_POSITION_COLUMNS,
    validate_pages,
    flatten_readings,
)
from rainledger.operators.pulls import REJECTION_REASONS, validate_pulls
from rainledger.operators.requests import parse_request_ranges
from rainledger.workspace import materialize

_FEED_DAY = ["feed_id", "feed_date"]


def request_coverage(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the days in each request that were fully fetched, failed or never attempted.

    To avoid exploding date ranges into days, compute cumulative counts of attempted and fetched
    days per feed, then take the difference between the two endpoints of each range.
    """
    ranges = parse_request_ranges(requests).where(col("first_day") <= col("last_day"))
    endpoint_structs = array(
        struct(col("last_day").alias("feed_date"), lit(1).alias("sign")),
        struct(date_sub("first_day", 1).alias("feed_date"), lit(-1).alias("sign")),
    )
    endpoints = ranges.select("request_id", "feed_id", inline(endpoint_structs))

    pulls = validate_pulls(validate_pages(pages)).select(*_FEED_DAY, "complete")
    feed_days = pulls.unionByName(
        endpoints.select(*_FEED_DAY), allowMissingColumns=True
    )
    is_fetched = bool_or("complete")
    cumulative_window = Window.partitionBy("feed_id").orderBy("feed_date")
    cumulative_counts = feed_days.groupBy(*_FEED_DAY).agg(
        count(is_fetched).over(cumulative_window).alias("tried"),
        count(when(is_fetched, 1)).over(cumulative_window).alias("fetched"),
    )

    sign = col("sign")
    request_counts = (
        endpoints.join(cumulative_counts, _FEED_DAY)
        .groupBy("request_id")
        .agg(
            F.sum(sign * unix_date("feed_date")).alias("asked"),
            F.sum(sign * col("tried")).alias("tried"),
            F.sum(sign * col("fetched")).alias("fetched"),
        )
    )
    return (
        requests.select("request_id")
        .join(request_counts, "request_id", "left")
        .fillna(0)
        .select(
            "request_id",
            col("asked").alias("days_asked"),
            col("fetched").alias("days_fetched"),
            (col("tried") - col("fetched")).alias("days_failed"),
            (col("asked") - col("tried")).alias("days_untried"),
        )
    )


def feed_reliability(pages: DataFrame) -> DataFrame:
    """Count attempted days, loadable days, pulls and rejected pulls by reason for each feed."""
    loaded_date = when(col("loads_readings"), col("feed_date"))
    return (
        validate_pulls(validate_pages(pages))
        .groupBy("feed_id")
        .agg(
            count_distinct("feed_date").alias("days_tried"),
            count_distinct(loaded_date).alias("days_loaded"),
            count("*").alias("pulls"),
            *(
                count_if(col("reason") == reason).alias(f"{reason}_pulls")
                for reason in REJECTION_REASONS
            ),
        )
    )


def refetch_revisions(pages: DataFrame) -> DataFrame:
    """Return readings added, removed or changed between a feed-day's first and last valid pull.

    The store is first-write-wins, so these revisions are not visible there.
    """
    validated_pages = materialize(validate_pages(pages).drop("stations"))
    valid_pulls = validate_pulls(validated_pages).where("loads_readings")
    pulls_to_compare = materialize(
        valid_pulls.groupBy(*_FEED_DAY)
        .agg(F.min("pull_id").alias("first"), F.max("pull_id").alias("last"))
        .where(col("first") != col("last"))
        .unpivot([], ["first", "last"], "which", "pull_id")
    )
    readings = flatten_readings(
        validated_pages.join(pulls_to_compare, "pull_id", "left_semi")
    )

    def get_pull_value(pull_label: str) -> Column:
        position = struct("page_id", *READING_POSITION_COLUMNS)
        return min_by("value_mm", when(col("which") == pull_label, position))

    return (
        readings.join(pulls_to_compare, "pull_id")
        .groupBy(*_FEED_DAY, "station_id", "reading_ts")
        .agg(
            get_pull_value("first").alias("first_mm"),
            get_pull_value("last").alias("last_mm"),
        )
        .where(~col("first_mm").eqNullSafe(col("last_mm")))
    )


def profile_json_fields(pages: DataFrame) -> DataFrame:
    """Return the page count and first and last date seen for each feed and JSON field path."""

    @pandas_udf(ArrayType(StringType()))
    def extract_paths(bodies: pd.Series) -> pd.Series:
        return bodies.map(field_paths)

    ok_pages = pages.where(col("http_status") == HTTP_OK)
    page_paths = ok_pages.select(
        "page_id", *_FEED_DAY, extract_paths("body").alias("paths")
    ).distinct()
    return (
        page_paths.withColumn("field_path", explode_outer("paths"))
        .dropna(subset="field_path")
        .groupBy("feed_id", "field_path")
        .agg(
            count("*").alias("pages"),
            F.min("feed_date").alias("first_date"),
            F.max("feed_date").alias("last_date"),
        )
    )
