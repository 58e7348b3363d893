"""Line-level boilerplate removal for each site, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from rainledger.llm.html_text import host_of
from rainledger.llm.rows import KEY, pack_row, key_columns, unpack_row
from rainledger.llm.skew import salted_join, salt, salt_bitmask
from rainledger.workspace import materialize


def remove_site_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    id_column: str = "page_id",
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    content. Lines are counted once per page and compared by a 64-bit hash after trimming
    whitespace. Blank lines are kept. Adds ``host``, parsed from ``url``, and the counts ``n_lines``
    and ``n_removed``.

    Returns one row per input row. Pages without a host are unchanged. Null and empty texts are also
    unchanged, but count towards their host's page total. Long texts are not truncated. Rows with
    the same id, url and text count as one page, and ids may be null. Other columns are preserved
    unless an output column replaces them.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must be from 0 to 1")
    packed = materialize(
        pack_row(pages, *key_columns(id_column, "url"), host_of("url").alias("host"))
    )
    boilerplate = _find_boilerplate_lines(
        packed.filter(col("host").isNotNull()), max_ratio, min_pages
    )

    joined = packed.join(boilerplate, KEY, "left").withColumn(
        "lines", split("row.text", "\n")
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "line_numbers")
    cleaned_text = array_join(transform(kept_indices, lambda i: get("lines", i)), "\n")
    return unpack_row(
        joined,
        text=when(col("line_numbers").isNull(), col("row.text")).otherwise(
            cleaned_text
        ),
        host=col("host"),
        n_lines=when(col("row.text") != "", size("lines")).otherwise(0).cast("long"),
        n_removed=coalesce(array_size("line_numbers"), lit(0)).cast("long"),
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``line_numbers`` to drop for each page that contains boilerplate."""
    lines = (
        pages.select(
            *KEY, "host", posexplode(split("row.text", "\n")).alias("number", "text")
        )
        .withColumn("text", btrim("text", lit(" \t\r")))
        .filter(col("text") != "")
        .select(*KEY, "host", "number", xxhash64("text").alias("line"), salt(*KEY))
    )
    page_count = count_distinct(*KEY)
    repeated_lines = materialize(
        lines.groupBy("host", "line")
        .agg(page_count.alias("line_pages"), salt_bitmask())
        .filter(col("line_pages") >= min_pages)
    )
    host_counts = materialize(pages.groupBy("host").agg(page_count.alias("host_pages")))
    # Both sides are materialized, so adaptive query execution can split a skewed host's partition.
    line_stats = repeated_lines.join(host_counts, "host")
    boilerplate = line_stats.filter(col("line_pages") / col("host_pages") > max_ratio)
    matches = salted_join(
        lines, boilerplate.select("host", "line", "salts"), ["host", "line"]
    )
    return matches.groupBy(*KEY).agg(collect_set("number").alias("line_numbers"))
