"""Order-dependent operations on a station's rows that avoid sorting the station in one task.

Raw readings and listings can be heavily skewed towards one station. Rows are therefore windowed
in one-hour blocks, and only one summary row per block enters the station-wide window. The number
of summary rows is bounded by the time span of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lit, max_by, struct, when

from rainledger.functions.localtime import SECONDS_PER_HOUR, slot_number

BLOCK_KEY = ["station_id", "block"]


def with_time_block(df: DataFrame, ts_col: str) -> DataFrame:
    """Add a ``block`` column with the one-hour block that contains each row's timestamp."""
    return df.withColumn("block", slot_number(ts_col, SECONDS_PER_HOUR))


def block_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by station and block."""
    return Window.partitionBy(*BLOCK_KEY).orderBy(*order_cols)


def block_summary_window() -> WindowSpec:
    """Return a window over a station's block summaries, ordered by block."""
    return Window.partitionBy("station_id").orderBy("block")


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_cross_block_aggregates(
    blocked_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute cross-block aggregates and join them back to the rows of each block.

    Each expression is a per-block aggregate in a window function over :func:`block_summary_window`.
    """
    summaries = blocked_df.groupBy(*BLOCK_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return blocked_df.join(summaries, BLOCK_KEY)


def filter_changed_rows(
    df: DataFrame, order_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each station's first row and rows whose ``tracked_cols`` differ from the previous row.

    ``order_cols`` must start with a timestamp column and be unique within a station.
    """
    state = struct(*tracked_cols)
    blocked_df = with_cross_block_aggregates(
        with_time_block(df, order_cols[0]),
        carried=lag(max_by(state, struct(*order_cols))).over(block_summary_window()),
    )
    previous_state = coalesce(lag(state).over(block_window(*order_cols)), "carried")
    flagged_df = blocked_df.withColumn("changed", ~state.eqNullSafe(previous_state))
    return flagged_df.filter("changed").select(*df.columns)


def as_of_join(
    df: DataFrame, states: DataFrame, ts_col: str, state_col: str
) -> DataFrame:
    """Add to each row its station's latest ``state_col`` value at or before ``ts_col``, if any.

    ``states`` must have at most one row per station and timestamp. The two sides are unioned and
    forward-filled in time order, so a row never matches more than one state.
    """
    tagged_states = states.select(
        "station_id", ts_col, state_col, lit(False).alias("is_row")
    )
    tagged_rows = df.withColumn("is_row", lit(True))
    unioned_df = with_time_block(
        tagged_rows.unionByName(tagged_states, allowMissingColumns=True), ts_col
    )

    last_in_block = max_by(state_col, when(~col("is_row"), col(ts_col)))
    blocked_df = with_cross_block_aggregates(
        unioned_df,
        carried=last(last_in_block, ignorenulls=True).over(
            preceding_rows_frame(block_summary_window())
        ),
    )
    latest_state = last(state_col, ignorenulls=True).over(
        preceding_rows_frame(block_window(ts_col, "is_row"))
    )
    filled_df = blocked_df.withColumn(state_col, coalesce(latest_state, "carried"))
    return filled_df.filter("is_row").select(*df.columns, state_col)


def with_run_start(
    df: DataFrame,
    window: WindowSpec,
    position_col: str,
    continues_run: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the ``position_col`` value at which each run of consecutive rows starts.

    ``continues_run`` is true if a row extends the previous row's run; null is treated as false.
    """
    flagged_df = df.withColumn(
        output_col, when(~continues_run.eqNullSafe(True), col(position_col))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn(output_col, F.max(output_col).over(running_window))
