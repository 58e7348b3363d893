"""Track station name and location changes, which the insert-only stations table does not record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rainledger.functions.localtime import to_bitmask, hour_of_day, local_day
from rainledger.operators.deliveries import validate_stations, filter_valid_rows
from rainledger.operators.keyed import last_per_key
from rainledger.operators.neighbours import SITE
from rainledger.operators.timeline import (
    as_of_join,
    filter_changed_rows,
    with_time_block,
    block_summary_window,
    preceding_rows_frame,
    with_cross_block_aggregates,
    block_window,
)
from rainledger.workspace import materialize

_DETAILS = ["station_name", *SITE]
_LISTING_ORDER = ["received_at", "row_id"]


def _valid_listings(raw_stations: DataFrame) -> DataFrame:
    return filter_valid_rows(validate_stations(raw_stations)).select(
        "station_id", *_LISTING_ORDER, *_DETAILS
    )


def station_versions(raw_stations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position, with validity periods."""
    changes_df = filter_changed_rows(
        _valid_listings(raw_stations).distinct(), _LISTING_ORDER, _DETAILS
    )
    with_block_stats_df = with_cross_block_aggregates(
        with_time_block(materialize(changes_df), "received_at"),
        versions_before=F.sum(count("*")).over(
            preceding_rows_frame(block_summary_window())
        ),
        next_block_from=lead(F.min("received_at")).over(block_summary_window()),
    )
    window = block_window(*_LISTING_ORDER)
    version_no = coalesce("versions_before", lit(0)) + row_number().over(window)
    return with_block_stats_df.select(
        "station_id",
        version_no.cast("int").alias("version_no"),
        *_DETAILS,
        col("received_at").alias("valid_from"),
        coalesce(lead("received_at").over(window), "next_block_from").alias("valid_to"),
    )


def totals_by_site(readings: DataFrame, raw_stations: DataFrame) -> DataFrame:
    """Aggregate each station's readings by its listed position as of the reading time."""
    listings_df = last_per_key(
        _valid_listings(raw_stations), ["station_id", "received_at"], ["row_id"]
    )
    moves_df = materialize(
        filter_changed_rows(listings_df, ["received_at"], SITE).select(
            "station_id",
            col("received_at").alias("first_ts"),
            struct(*SITE).alias("site"),
        )
    )
    return (
        as_of_join(
            materialize(_aggregate_between_moves(readings, moves_df)),
            moves_df,
            "first_ts",
            "site",
        )
        .groupBy("station_id", "site.latitude", "site.longitude")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.sum("total_mm").alias("total_mm"),
        )
        .select("station_id", "first_ts", "last_ts", *SITE, "readings", "total_mm")
    )


def _aggregate_between_moves(readings: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Pre-aggregate readings into time intervals that do not span a station move.

    Gauges rarely move, so an interval is nearly always a whole day. A day with a move is grouped
    by hour, and only the hour of the move is grouped by reading timestamp.
    """

    def with_day_and_hour_bit(df: DataFrame, timestamp_col: str) -> DataFrame:
        hour_bit = to_bitmask(hour_of_day(timestamp_col))
        return df.withColumns({"day": local_day(timestamp_col), "hour_bit": hour_bit})

    move_days_df = (
        with_day_and_hour_bit(moves_df, "first_ts")
        .groupBy("station_id", "day")
        .agg(bit_or("hour_bit").alias("moving_hours"))
    )
    has_move = col("moving_hours").bitwiseAND(col("hour_bit")) != 0
    interval_keys = [
        when(~has_move, col("hour_bit")),
        when(has_move, col("reading_ts")),
    ]
    return (
        with_day_and_hour_bit(readings, "reading_ts")
        .join(materialize(move_days_df), ["station_id", "day"], "left")
        .groupBy("station_id", "day", *interval_keys)
        .agg(
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            count("*").alias("readings"),
            F.sum("value_mm").alias("total_mm"),
        )
        .select("station_id", "first_ts", "last_ts", "readings", "total_mm")
    )
