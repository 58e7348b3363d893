"""Exact percentiles for groups that are too large to sort or hold in a single task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    shiftright,
    when,
)

from rainledger.workspace import materialize

_BUCKET_BITS = 12


def compute_exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of integer ``value_col`` per ``key``, as named columns.

    The first pass builds a coarse histogram to find the bucket containing each target rank.
    The second pass counts rows per distinct value in those buckets only.
    """
    bucketed = df.select(
        key, value_col, shiftright(value_col, _BUCKET_BITS).alias("bucket")
    )
    window = Window.partitionBy(key)
    histogram = bucketed.groupBy(key, "bucket").agg(
        count("*").alias("size"),
        (F.sum(count("*")).over(window.orderBy("bucket")) - count("*")).alias(
            "rows_below"
        ),
        F.sum(count("*")).over(window).alias("group_size"),
    )
    rank = call_function("div", col("group_size") * col("percent") + 99, lit(100))
    target_buckets = materialize(
        histogram.withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("rank_in_bucket", rank - col("rows_below"))
        .filter(col("rank_in_bucket").between(1, col("size")))
        .select(key, "bucket", "percent", "rank_in_bucket")
    )

    value_groups = bucketed.join(target_buckets, [key, "bucket"], "left_semi").groupBy(
        key, "bucket", value_col
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "percent").orderBy(value_col)
    )
    candidates = (
        value_groups.count()
        .join(target_buckets, [key, "bucket"])
        .withColumn("is_reached", cumulative_count >= col("rank_in_bucket"))
        .filter("is_reached")
    )
    return candidates.groupBy(key).agg(
        *(
            F.min(when(col("percent") == percentile, col(value_col))).alias(name)
            for name, percentile in percentiles.items()
        )
    )
