"""Key-based operations: deduplication (keep first or last), insert-only filtering and upsert."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from rainledger.functions.days import Days
from rainledger.functions.localtime import local_day
from rainledger.workspace import staged

# A station id has at most four characters, so this many station-days take a few tens of MB.
MAX_BROADCAST_STATION_DAYS = 500_000


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    value_columns = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(
        *(agg_func(name, sort_key).alias(name) for name in value_columns)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key. Rows that tie on ``order_by`` must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Rows that tie on ``order_by`` must be exact duplicates."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a fact table.

    Readings compress so well that millions of rows can fall under Spark's auto-broadcast threshold.
    """
    return df.hint("merge")


def filter_new_keys(
    incoming_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored_df``."""
    return incoming_df.join(
        hint_sort_merge_join(stored_df.select(*key)), list(key), "left_anti"
    )


def stored(name: str) -> Column:
    """Reference a stored column in an ``on_match`` expression of :func:`upsert_rows`."""
    return col(f"stored.{name}")


def incoming(name: str) -> Column:
    """Reference an incoming column in an ``on_match`` expression of :func:`upsert_rows`."""
    return col(f"incoming.{name}")


def upsert_rows(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    on_match: Mapping[str, Column],
) -> DataFrame:
    """Return ``stored_df`` after upserting ``incoming_df``, which must be unique on ``key``.

    New keys are inserted. For matching keys, the columns in ``on_match`` are set to the given
    expressions and the rest keep their stored values. No rows are deleted.
    """
    left = stored_df.withColumn("present", lit(True)).alias("stored")
    right = incoming_df.withColumn("present", lit(True)).alias("incoming")

    def merge_column(name: str) -> Column:
        return (
            when(stored("present").isNull(), incoming(name))
            .when(incoming("present").isNull(), stored(name))
            .otherwise(on_match.get(name, stored(name)))
            .alias(name)
        )

    columns = (
        name if name in key else merge_column(name) for name in stored_df.columns
    )
    return left.join(right, list(key), "full_outer").select(*columns)


def find_changed_rows(
    stored_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows an upsert would insert or update, with the stored value as ``old_mm``."""
    old_values = stored_df.select(*key, col("value_mm").alias("old_mm"))
    joined = incoming_df.join(hint_sort_merge_join(old_values), list(key), "left")
    return joined.filter(~col("value_mm").eqNullSafe(col("old_mm")))


@dataclass(frozen=True)
class DeliveryScope:
    """The station-days covered by a delivery. Only stored rows in this scope can match its keys."""

    instant: str
    days: Days
    station_days: DataFrame
    size: int

    @classmethod
    @contextmanager
    def of(cls, df: DataFrame, instant: str) -> Iterator[DeliveryScope]:
        """Compute the scope of ``df`` in one pass. It is valid until the context exits."""
        day_number = unix_date(local_day(instant)).alias("day_number")
        with staged(df.select("station_id", day_number).distinct()) as station_days:
            stations_per_day = dict(
                station_days.groupBy("day_number").count().collect()
            )
            days = Days(frozenset(stations_per_day))
            yield cls(instant, days, station_days, sum(stations_per_day.values()))

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Prune out-of-scope stored rows with a broadcast semi-join so they are not shuffled.

        A few late readings then shuffle a few station-days instead of full days for all stations.
        If the scope is too large to broadcast, filtering is left to the downstream join.
        """
        if self.size > MAX_BROADCAST_STATION_DAYS:
            return stored_df
        return (
            stored_df.withColumn("day_number", unix_date(local_day(self.instant)))
            .join(
                broadcast(self.station_days), ["station_id", "day_number"], "left_semi"
            )
            .select(*stored_df.columns)
        )
