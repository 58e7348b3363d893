"""Load feed pages into the readings and stations tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rainledger.functions.amounts import round_to_whole_mm
from rainledger.functions.days import Days
from rainledger.operators.pages import (
    READING_POSITION_COLUMNS,
    STATION_POSITION_COLUMNS,
    validate_pages,
    compute_decoded_page_stats,
    flatten_readings,
    flatten_stations,
)
from rainledger.operators.pulls import validate_pulls
from rainledger.plans.together import run_concurrently
from rainledger.sources.store import REJECTED_PULLS, Store
from rainledger.workspace import materialize, staged

PAGE_ORDER = ("feed_date", "page_id")


def insert_new_readings(
    store: Store, readings: DataFrame, order_cols: Sequence[str], run_time: datetime
) -> Days:
    """Round valid readings to whole mm and insert the first row per new key by ``order_cols``.

    Returns the days covered by all input readings, including those already stored.
    """
    return store.readings.insert_new(
        _to_stored_readings(readings, run_time), order_cols
    )


def _to_stored_readings(readings: DataFrame, run_time: datetime) -> DataFrame:
    derived_cols = {
        "value_mm": round_to_whole_mm(col("value_mm")),
        "extraction_ts": lit(run_time),
    }
    return readings.withColumns(derived_cols)


def insert_new_stations(
    store: Store, stations: DataFrame, order_cols: Sequence[str], run_time: datetime
) -> None:
    """Insert the first valid listing per new station, ordered by ``order_cols``."""
    store.stations.insert_new(
        stations.withColumn("extraction_ts", lit(run_time)), order_cols
    )


def ingest_range(
    store: Store, pages: DataFrame, first_day: date, last_day: date, run_time: datetime
) -> None:
    """Load readings and stations for the feed dates from ``first_day`` to ``last_day``.

    Each pull is all-or-nothing: an invalid page, a broken pagination chain or one invalid reading
    rejects it, and one invalid station rejects its stations. Other pulls are unaffected, and every
    rejection is recorded in ``rejected_pulls``. Response bodies are parsed once and never shuffled.
    """
    with prepared_load(store, pages, first_day, last_day, run_time) as batch:
        run_concurrently(
            store.spark,
            batch.write_readings,
            batch.write_stations,
            batch.write_rejections,
        )


def ingest_stations(
    store: Store, pages: DataFrame, first_day: date, last_day: date, run_time: datetime
) -> None:
    """Like :func:`ingest_range`, but skip the readings to backfill only the stations table."""
    with prepared_load(store, pages, first_day, last_day, run_time) as batch:
        run_concurrently(store.spark, batch.write_stations, batch.write_rejections)


@dataclass(frozen=True)
class IngestBatch:
    """Validated pages and rejected pulls, with writers for readings, stations and rejections."""

    store: Store
    checked: DataFrame
    rejected: DataFrame
    run_time: datetime

    def write_readings(self) -> None:
        """Insert new readings from the loadable pulls."""
        readings = flatten_readings(self._loadable_pages())
        insert_new_readings(
            self.store, readings, PAGE_ORDER + READING_POSITION_COLUMNS, self.run_time
        )

    def write_stations(self) -> None:
        """Insert new stations from the fully valid pulls."""
        stations = flatten_stations(self._flawless_pages())
        insert_new_stations(
            self.store, stations, PAGE_ORDER + STATION_POSITION_COLUMNS, self.run_time
        )

    def write_rejections(self) -> None:
        """Record the pulls that were fully or partially rejected."""
        self.store.table(REJECTED_PULLS).insert_new(self.rejected)

    def write_and_count(self) -> DataFrame:
        """Run all three writes and return metrics for each ``feed_date`` that has pages."""
        writes = (
            self._write_counted_readings,
            self.write_stations,
            self.write_rejections,
        )
        input_stats, insert_counts, *_ = run_concurrently(
            self.store.spark, self._count_offered, *writes
        )
        return input_stats.join(insert_counts, "feed_date", "left")

    def unsettled(self, feeds: DataFrame) -> DataFrame:
        """Return each ``feed_id`` in ``feeds`` that has no fully valid pull in this batch."""
        completed_feeds = self._flawless_pages().select("feed_id").distinct()
        return (
            feeds.select("feed_id")
            .distinct()
            .join(completed_feeds, "feed_id", "left_anti")
        )

    def _unloadable(self) -> DataFrame:
        return self.rejected.filter(~col("loads_readings"))

    def _loadable_pages(self) -> DataFrame:
        return self.checked.join(self._unloadable(), "pull_id", "left_anti")

    def _flawless_pages(self) -> DataFrame:
        return self.checked.join(self.rejected, "pull_id", "left_anti")

    def _write_counted_readings(self) -> DataFrame:
        table = self.store.readings
        readings = _to_stored_readings(
            flatten_readings(self._loadable_pages()), self.run_time
        )
        with (
            table.new_rows(readings, PAGE_ORDER + READING_POSITION_COLUMNS) as (
                new_readings,
                _,
            ),
            staged(
                new_readings.select(*table.spec.schema.names, "feed_date")
            ) as staged_df,
        ):
            counts = staged_df.groupBy("feed_date").agg(
                count("*").alias("new_readings")
            )
            actions = (lambda: materialize(counts), lambda: table.append(staged_df))
            return run_concurrently(self.store.spark, *actions)[0]

    def _count_offered(self) -> DataFrame:
        by_date = compute_decoded_page_stats(self._loadable_pages()).groupBy(
            "feed_date"
        )
        load_stats = by_date.agg(
            F.sum("reading_count").alias("readings"),
            F.sum("station_count").alias("stations"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        rejection_counts = (
            self._unloadable()
            .groupBy("feed_date")
            .agg(count("*").alias("rejected_pulls"))
        )
        return materialize(load_stats.join(rejection_counts, "feed_date", "full_outer"))


@contextmanager
def prepared_load(
    store: Store, pages: DataFrame, first_day: date, last_day: date, run_time: datetime
) -> Iterator[IngestBatch]:
    """Yield the parsed and validated pages of a feed date range, staged until the context exits."""
    pages_in_range = pages.filter(col("feed_date").between(first_day, last_day))
    with (
        staged(validate_pages(pages_in_range)) as validated_pages,
        staged(
            validate_pulls(validated_pages).filter(col("reason").isNotNull())
        ) as rejected_pulls,
    ):
        yield IngestBatch(store, validated_pages, rejected_pulls, run_time)
