"""Streaming ingestion of feed pages and flat deliveries.

These jobs keep no state in Spark. They deduplicate against the keys in the stored tables, so a
duplicate is detected however late it arrives, and retrying a micro-batch is idempotent.
"""

import math
from collections.abc import Callable
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from rainledger import schemas
from rainledger.functions.amounts import round_to_whole_mm
from rainledger.operators.deliveries import (
    ARRIVAL_ORDER,
    validate_readings,
    filter_valid_rows,
)
from rainledger.operators.pages import (
    READING_POSITION_COLUMNS,
    STATION_POSITION_COLUMNS,
    validate_pages,
    flatten_readings,
    flatten_stations,
)
from rainledger.operators.pulls import BAD_READING, BAD_STATION
from rainledger.plans.ingest import insert_new_readings, insert_new_stations
from rainledger.plans.rollup import roll_up
from rainledger.plans.together import run_concurrently
from rainledger.sources.store import QUARANTINED_READINGS, SKIPPED_PAGES, Store
from rainledger.sources.table import TableSpec
from rainledger.streaming.sink import start_stream
from rainledger.workspace import staged

PAGES_PER_LOAD = 1_000_000
READINGS_PER_LOAD = 200_000_000

CLEAN_READINGS = TableSpec(
    "clean_readings",
    schemas.extend_schema(schemas.READING, row_id=LongType()),
    key=("station_id", "reading_ts"),
    instant="reading_ts",
    period="day",
)


def start_page_ingest(
    store: Store,
    pages: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    pages_per_load: int = PAGES_PER_LOAD,
) -> StreamingQuery:
    """Start a query that updates readings, stations and hourly totals from feed pages.

    Each page is processed without waiting for the rest of its pull. A page is skipped if it is
    invalid or has an invalid reading; an invalid station drops only the page's stations. Each case
    is recorded in ``skipped_pages``.

    A backlog is processed in chunks of about ``pages_per_load`` pages. Chunks are split by page id
    rather than by file, because the earliest page takes precedence and files arrive out of order.
    """
    skip_reason = coalesce(
        "problem",
        when(col("has_bad_reading"), BAD_READING).when(
            col("has_bad_station"), BAD_STATION
        ),
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, store.spark) as staged_df:
            for chunk_df in _split_by_arrival(staged_df, "page_id", pages_per_load):
                _load_pages(store, chunk_df, clock())

    validated_df = validate_pages(pages).withColumn("reason", skip_reason)
    return start_stream(store, "page_ingest", validated_df, load_batch, every)


def _split_by_arrival(
    df: DataFrame, arrival_col: str, chunk_size: int
) -> list[DataFrame]:
    num_chunks = math.ceil(df.count() / chunk_size)
    if num_chunks <= 1:
        return [df]
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    min_id, splits = df.agg(
        F.min(arrival_col), percentile_approx(arrival_col, quantiles)
    ).first()
    bounds = pairwise(sorted({min_id - 1, *splits}))
    return [
        df.filter(col(arrival_col).between(lower + 1, upper)) for lower, upper in bounds
    ]


def _load_pages(store: Store, validated_df: DataFrame, run_time: datetime) -> None:
    is_valid = col("reason").isNull()
    readings_df = flatten_readings(
        validated_df.filter(is_valid | (col("reason") == BAD_STATION))
    )
    stations_df = flatten_stations(validated_df.filter(is_valid))

    def load_and_roll_up() -> None:
        days = insert_new_readings(
            store, readings_df, ("page_id", *READING_POSITION_COLUMNS), run_time
        )
        roll_up(store, days, run_time)

    run_concurrently(
        store.spark,
        load_and_roll_up,
        lambda: insert_new_stations(
            store, stations_df, ("page_id", *STATION_POSITION_COLUMNS), run_time
        ),
        lambda: store.table(SKIPPED_PAGES).insert_new(validated_df.filter(~is_valid)),
    )


def start_reading_cleaner(
    store: Store,
    delivered: DataFrame,
    every: str | None = None,
    readings_per_load: int = READINGS_PER_LOAD,
) -> StreamingQuery:
    """Stream valid, deduplicated readings into ``clean_readings`` and quarantine invalid rows.

    A backlog is processed in row id order, in chunks of about ``readings_per_load`` rows.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, store.spark) as staged_df:
            for chunk_df in _split_by_arrival(staged_df, "row_id", readings_per_load):
                _load_readings(store, chunk_df)

    return start_stream(
        store, CLEAN_READINGS.name, validate_readings(delivered), load_batch, every
    )


def _load_readings(store: Store, validated_df: DataFrame) -> None:
    valid_df = filter_valid_rows(validated_df).withColumn(
        "value_mm", round_to_whole_mm(col("value_mm"))
    )
    run_concurrently(
        store.spark,
        lambda: store.table(CLEAN_READINGS).insert_new(valid_df, ARRIVAL_ORDER),
        lambda: store.table(QUARANTINED_READINGS).insert_new(
            validated_df.filter("is_bad")
        ),
    )
