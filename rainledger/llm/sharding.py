"""Sharding by proportional stratified interleaving, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from rainledger.llm.ranking import uniform, with_random_sort_key, with_running_total
from rainledger.llm.rows import pack_row, unpack_row

# A prime larger than any row count, so multiplying by it modulo the count permutes the ranks.
_PERMUTATION_PRIME = 11400714819323198549


def interleave_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard, both zero-based.

    Documents in each ``source`` are shuffled by ``seed`` and ranked. Dividing the rank by the
    source's row count spaces them evenly from 0 to 1, so a global sort on that value interleaves
    the sources proportionally. The result is split into shards whose row counts differ by at most
    one. Every shard, and every contiguous range of slots, matches the overall source distribution.

    Every row is assigned exactly once, including duplicates and rows with null ids; no text is
    required. A null source is treated as a separate source. If there are fewer rows than shards,
    some shards are empty. Other columns are preserved unless an output column replaces them.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = with_random_sort_key(
        pack_row(docs, struct("source").alias("stratum")), seed
    )
    ranked = with_running_total(packed, ["stratum"], ["draw", "tie"], lit(1))

    # Permute the ranks: duplicate documents share a sort key and would otherwise be adjacent.
    rank = expr(f"bigint(before * {_PERMUTATION_PRIME}BD % total)")
    # A random offset per source keeps small sources from clustering in the middle of the order.
    fractional_rank = (rank + uniform(seed, "stratum")) / col("total")
    normalized = ranked.select("row", "stratum", fractional_rank.alias("fraction"))
    interleaved = with_running_total(normalized, [], ["fraction", "stratum"], lit(1))

    sharded = interleaved.withColumn(
        "shard", expr(f"int(before * {num_shards} div total)")
    )
    shard_start = expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
    return unpack_row(sharded, shard=col("shard"), slot=col("before") - shard_start)
