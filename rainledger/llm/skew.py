"""Helpers for joining on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    xxhash64,
)

SALTS = 64
MAX_BROADCAST_ROWS = 2_000_000


def salt(*columns: Column | str) -> Column:
    """Return a ``salt`` column that distributes a key's rows by the hash of ``columns``."""
    return pmod(xxhash64(*columns), lit(SALTS)).cast("int").alias("salt")


def salt_bitmask() -> Column:
    """Return the aggregate ``salts``, a bitmask of the ``salt`` values present in the group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(
    salted_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``salted_df`` to a per-key ``summary_df`` that includes :func:`salt_bitmask`.

    Each summary row is replicated once per salt present for its key. A rare key therefore costs no
    more than in a plain join, while a hot key is split 64 ways before adaptive query execution
    splits it further.
    """
    used_salts = F.filter(
        lit(list(range(SALTS))), lambda bit: getbit("salts", bit) == 1
    )
    replicated_df = summary_df.withColumn("salt", explode(used_salts)).drop("salts")
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast ``df`` if its row count's upper bound is small. Assumes a few numbers per row."""
    return broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
