"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rainledger.workspace import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``, as ``output_col``.

    Rows are range-partitioned, sorted and numbered within each partition. Only each partition's
    first id and row count are collected to the driver, to compute its offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_no").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("serial") + get(lit(offsets), col("range_no"))
    return sorted_df.select(*df.columns, row_number.alias(output_col))
