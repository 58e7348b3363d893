"""Traverse the pagination tokens of recorded pages to determine how far each pull progressed.

Each page has at most one successor, so the pages reachable from the first form a path that either
terminates or enters a cycle. Typical pulls are traversed within a single row. For longer pulls,
pages linked in id order are merged into segments, which are traversed by pointer doubling. The
number of joins is logarithmic in the number of segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    lag,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    size,
    struct,
    try_element_at,
    when,
)

from rainledger.operators.keyed import first_per_key
from rainledger.operators.pages import decode_pages
from rainledger.operators.pulls import with_page_bucket
from rainledger.operators.timeline import with_run_start
from rainledger.workspace import materialize

MAX_PAGES_IN_ONE_ROW = 512

_PAGE_COLUMNS = ("page_id", "next_token", "is_bad")


def traverse_token_chains(
    pages: DataFrame, max_pages_in_one_row: int = MAX_PAGES_IN_ONE_ROW
) -> DataFrame:
    """Return each pull's reached and unreached page counts, last reached page and outcome.

    The ``outcome`` is ``finished``, ``bad_page``, ``missing_page`` or ``loop``. If several pages
    share a request token, the one with the lowest id is used.
    """
    is_bad = col("problem").isNotNull()
    page_metadata = materialize(
        decode_pages(pages)
        .withColumns({"is_bad": is_bad, "next_token": when(~is_bad, col("next_token"))})
        .select("pull_id", "page_id", "request_token", "next_token", "is_bad")
        .distinct()
    )
    pulls = page_metadata.groupBy("pull_id").agg(count("*").alias("pages"))
    long_pulls = pulls.filter(col("pages") > max_pages_in_one_row)
    responses = first_per_key(page_metadata, ["pull_id", "request_token"], ["page_id"])

    if long_pulls.isEmpty():
        outcomes = _traverse_in_one_row(responses)
    else:
        outcomes = _traverse_in_one_row(
            responses.join(long_pulls, "pull_id", "left_anti")
        ).unionByName(
            _traverse_by_pointer_doubling(
                _merge_chain_segments(
                    responses.join(long_pulls, "pull_id", "left_semi")
                )
            )
        )
    pages_reached = coalesce("pages_reached", lit(0)).cast("long")
    return pulls.join(outcomes, "pull_id", "left").select(
        "pull_id",
        coalesce("outcome", lit("missing_page")).alias("outcome"),
        pages_reached.alias("pages_reached"),
        "last_page_id",
        (col("pages") - pages_reached).alias("pages_unreached"),
    )


def _classify_chain_outcome(
    is_bad: Column, next_token: Column, has_next: Column
) -> Column:
    """Classify a chain by its last page. Any successor was already visited, indicating a cycle."""
    return (
        when(is_bad, "bad_page")
        .when(next_token.isNull(), "finished")
        .when(has_next, "loop")
        .otherwise("missing_page")
    )


def _traverse_in_one_row(responses: DataFrame) -> DataFrame:
    page = struct(*_PAGE_COLUMNS)
    is_first = col("request_token").isNull()
    token_entries = collect_list(when(~is_first, struct("request_token", page)))
    pulls = responses.groupBy("pull_id").agg(
        collect_list(when(is_first, page)).alias("start"),
        map_from_entries(token_entries).alias("by_token"),
    )

    def get_next_page(path: Column) -> Column:
        return try_element_at("by_token", element_at(path, -1)["next_token"])

    def extend_path(path: Column, _: Column) -> Column:
        is_unvisited = ~array_contains(path["page_id"], get_next_page(path)["page_id"])
        return when(is_unvisited, array_append(path, get_next_page(path))).otherwise(
            path
        )

    path = aggregate(map_keys("by_token"), array(get("start", 0)), extend_path)
    last_page = element_at("path", -1)
    has_next = get_next_page(col("path")).isNotNull()
    return (
        pulls.filter(size("start") > 0)
        .withColumn("path", path)
        .select(
            "pull_id",
            _classify_chain_outcome(
                last_page["is_bad"], last_page["next_token"], has_next
            ).alias("outcome"),
            size("path").alias("pages_reached"),
            last_page["page_id"].alias("last_page_id"),
        )
    )


def _merge_chain_segments(responses: DataFrame) -> DataFrame:
    """Merge each page with the previous page by id if that page is its only predecessor.

    Segments can only be entered at the start. Each has a ``pages`` count and its last page's id.
    """
    in_degrees = responses.groupBy(
        "pull_id", col("next_token").alias("request_token")
    ).count()
    bucketed = with_page_bucket(
        responses.join(in_degrees, ["pull_id", "request_token"], "left")
    )
    window = Window.partitionBy("pull_id", "stretch").orderBy("page_id")
    follows_previous = col("request_token") == lag("next_token").over(window)
    return materialize(
        with_run_start(
            bucketed, window, "page_id", follows_previous & (col("count") == 1), "leg"
        )
        .groupBy("pull_id", "stretch", "leg")
        .agg(
            count("*").alias("pages"),
            min_by("request_token", "page_id").alias("request_token"),
            *(max_by(name, "page_id").alias(name) for name in _PAGE_COLUMNS),
        )
    )


def _traverse_by_pointer_doubling(segments: DataFrame) -> DataFrame:
    targets = segments.select(
        "pull_id",
        col("request_token").alias("next_token"),
        col("page_id").alias("target"),
    )
    linked = materialize(segments.join(targets, ["pull_id", "next_token"], "left"))

    # Loop invariant: ``reached`` holds the segments fewer than ``stride`` steps from a start, and
    # ``jumps`` maps each segment to the one exactly ``stride`` steps ahead.
    starts = linked.filter(col("request_token").isNull())
    reached = starts.select("page_id", lit(0).cast("long").alias("step"))
    jumps = linked.select("page_id", "target").dropna()
    stride, reached_count = 1, reached.count()
    while True:
        frontier = reached.join(jumps, "page_id").select("target", col("step") + stride)
        min_steps = (
            reached.union(frontier).groupBy("page_id").agg(F.min("step").alias("step"))
        )
        reached = materialize(min_steps)
        reached_count, previous_count = reached.count(), reached_count
        if reached_count == previous_count:
            break
        doubled_jumps = jumps.toDF("page_id", "via").join(
            jumps.toDF("via", "target"), "via"
        )
        jumps = materialize(doubled_jumps.select("page_id", "target"))
        stride *= 2

    outcome = _classify_chain_outcome(
        col("is_bad"), col("next_token"), col("target").isNotNull()
    )
    return (
        linked.join(reached, "page_id")
        .groupBy("pull_id")
        .agg(
            max_by(outcome, "step").alias("outcome"),
            F.sum("pages").alias("pages_reached"),
            max_by("page_id", "step").alias("last_page_id"),
        )
    )
