"""Seeded row ordering and distributed running totals that avoid a single-task bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, when, xxhash64

from rainledger.llm.skew import shuffle_partitions

SLICES_PER_PARTITION = 8


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 12) / lit(2.0**52)


def with_random_sort_key(packed: DataFrame, seed: int) -> DataFrame:
    """Add a seeded sort key, ``draw``, and a tiebreaker, ``tie``, to packed documents.

    The sort key is derived from ``doc_id``. Other columns matter only for null or duplicate ids.
    """
    hashable_columns = [
        col("row")[field.name]
        for field in packed.schema["row"].dataType
        if not any(
            type_name in field.dataType.simpleString()
            for type_name in ("map<", "variant")
        )
    ]
    tiebreaker = uniform(seed, *hashable_columns)
    sort_key = when(
        col("row.doc_id").isNotNull(), uniform(seed, "row.doc_id")
    ).otherwise(tiebreaker)
    return packed.withColumns({"draw": sort_key, "tie": tiebreaker})


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``amount`` per group, and the group ``total``.

    The first ``order_by`` column must be uniformly distributed from 0 to 1. It splits each group
    into slices that are summed independently, so the group-level window has only one row per slice.
    """
    num_slices = SLICES_PER_PARTITION * shuffle_partitions(df)
    sliced = df.withColumn("slice", floor(col(order_by[0]) * num_slices))
    slice_totals = sliced.groupBy(*group_by, "slice").agg(F.sum(amount).alias("amount"))
    group_window = Window.partitionBy(*group_by)
    offsets = slice_totals.select(
        *group_by,
        "slice",
        (F.sum("amount").over(group_window.orderBy("slice")) - col("amount")).alias(
            "offset"
        ),
        F.sum("amount").over(group_window).alias("total"),
    )
    running_window = Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_sum = col("offset") + F.sum(amount).over(running_window) - amount
    joined = sliced.join(offsets.hint("shuffle_hash"), [*group_by, "slice"])
    return joined.select(*df.columns, preceding_sum.alias("before"), "total")
