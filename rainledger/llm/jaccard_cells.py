"""Partition shingle sets for the similarity join without enumerating candidate pairs.

Similar sets overlap in their *prefixes*, which hold their rarest shingles. A shingle's *leader* is
the first set with that shingle in its prefix. Each set is assigned to a *cell* (a candidate block)
for the leader of each of its shared shingles. Near-duplicates share dozens of shingles but only a
few leaders, so each is replicated to few cells, and most sets are not assigned to any. Large cells
are split into chunks, and a pair of chunks forms a *tile*.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from rainledger.llm.arrays import iter_chunk_slices
from rainledger.llm.rows import KEY
from rainledger.llm.shingle_sets import shingle_sets
from rainledger.llm.skew import salted_join, salt, salt_bitmask
from rainledger.workspace import materialize

SHINGLES_PER_CHUNK = 500_000
# A cell is skewed if more than this many chunks must be compared with all its other chunks.
SKEW_THRESHOLD_CHUNKS = 3

_SIZE_BAND_BITS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the inclusive Jaccard ``threshold`` for linking sets."""

    width: int
    threshold: Fraction

    @property
    def shingles_per_spare(self) -> int:
        """The number of shingles a set needs for each incidental match it may ignore."""
        return math.ceil(30 / self.threshold)

    def prefix_length(self, size: int) -> int:
        """Return a prefix length at which similar sets overlap despite ignored shingle matches."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_missing = size * (denominator - numerator) // denominator
        max_match_size = size * denominator // numerator
        return max_missing + (size + max_match_size) // self.shingles_per_spare + 1


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """Return a set's 128-bit digest as two int64 values. The first suffices for partitioning."""
    return np.frombuffer(blake2b(shingles, digest_size=16).digest(), np.int64)


def assign_cells(
    texts: DataFrame,
    sets: DataFrame,
    common: Broadcast,
    similarity: SimilarityConfig,
    sets_per_chunk: int,
) -> DataFrame:
    """Return one row per set and ``cell``, with the set's ``earlier`` cells and chunk ``load``."""
    chunk_fraction = greatest(col("size") / SHINGLES_PER_CHUNK, lit(1 / sets_per_chunk))
    candidates = materialize(_find_candidate_cells(texts, sets, common, similarity))
    return candidates.withColumn("cell", explode("cells")).select(
        *(*KEY, "node", "copies", "cell"),
        F.filter("cells", lambda cell: cell < col("cell")).alias("earlier"),
        least(chunk_fraction, lit(1.0)).alias("load"),
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each cell member to a ``chunk`` and flag skewed cells as ``crowded``.

    Each chunk must be compared with its cell's chunks ``first_partner`` through ``last_partner``.

    Two kinds of group need no internal comparisons: members of the same ``family``, whose links
    are already known, and members that share an earlier cell, since each pair is evaluated in its
    first shared cell. The largest such group gets dedicated chunks, which are compared only with
    the chunks outside that group.
    """
    salted = members.select("*", salt("node"))
    labels = array(array_min("earlier"), "family")
    group_stats = (
        salted.select("cell", "load", "salt", posexplode(labels).alias("kind", "label"))
        .groupBy("cell", "kind", "label")
        .agg(count("*").alias("sets"), F.sum("load").alias("load"), salt_bitmask())
    )
    resolved_group = when(
        col("label").isNotNull(), struct("sets", "kind", "label", "load")
    )
    is_first_kind = col("kind") == 0
    cell_stats = group_stats.groupBy("cell").agg(
        F.sum(when(is_first_kind, col("sets"))).alias("sets"),
        F.sum(when(is_first_kind, col("load"))).alias("load"),
        F.max(resolved_group).alias("met"),
        bit_or("salts").alias("salts"),
    )
    resolved_load = coalesce("met.load", lit(0.0))
    # Floating-point sums are order-dependent, so materialize the chunk counts to keep them stable.
    layouts = materialize(
        cell_stats.filter(col("sets") > greatest("met.sets", lit(1))).select(
            *("cell", "salts", "met"),
            ceil(col("load") - resolved_load).alias("new_chunks"),
            ceil(resolved_load).alias("met_chunks"),
        )
    )
    in_resolved_group = get(labels, col("met.kind")) == col("met.label")
    member_hash = xxhash64("node", "cell")
    new_chunks = col("new_chunks")
    resolved_chunks = col("met_chunks")
    chunk = when(in_resolved_group, new_chunks + pmod(member_hash, resolved_chunks))
    num_partners = when(in_resolved_group, new_chunks).otherwise(
        new_chunks + resolved_chunks
    )
    return salted_join(salted, layouts, ["cell"]).select(
        *members.columns,
        chunk.otherwise(pmod(member_hash, new_chunks)).alias("chunk"),
        lit(0).alias("first_partner"),
        (num_partners - 1).alias("last_partner"),
        (new_chunks > SKEW_THRESHOLD_CHUNKS).alias("crowded"),
    )


def _find_candidate_cells(
    texts: DataFrame, sets: DataFrame, common: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that may match another set, each with its candidate ``cells``."""
    emit_prefixes = partial(_emit_prefixes, common=common, similarity=similarity)
    prefixes = texts.mapInArrow(emit_prefixes, "shingle long, set_id long, leader long")
    by_shingle = Window.partitionBy("shingle")
    min_set_id = F.min("set_id").over(by_shingle)
    max_set_id = F.max("set_id").over(by_shingle)
    leader = coalesce("leader", when(min_set_id != max_set_id, min_set_id))
    shared = prefixes.select("set_id", leader.alias("leader")).dropna()
    leader_counts = shared.groupBy("set_id", "leader").agg(count("*").alias("shingles"))

    fewest_shared_first = Window.partitionBy("set_id", "node").orderBy(
        "shingles", desc("leader")
    )
    max_ignored = expr(f"size div {similarity.shingles_per_spare}") * col("copies")
    retained_leaders = (
        leader_counts.join(sets, "set_id")
        .withColumn("so_far", F.sum("shingles").over(fewest_shared_first))
        .filter(col("so_far") > max_ignored)
    )
    # Sets of very different sizes cannot match, so each leader has one cell per size band.
    numerator, denominator = similarity.threshold.as_integer_ratio()
    bands = sequence(
        _size_band(col("size")),
        _size_band(expr(f"size * {denominator} div {numerator}")),
    )
    cell = col("leader").bitwiseAND(-1 << _SIZE_BAND_BITS) + col("band")
    with_bands = retained_leaders.withColumn("band", explode(bands))
    by_set = with_bands.groupBy("set_id", "node", *KEY, "size", "copies")
    return by_set.agg(collect_set(cell).alias("cells"))


def _size_band(size: Column) -> Column:
    return length(F.bin(size))


def _emit_prefixes(
    batches: Iterator[pa.RecordBatch], common: Broadcast, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per prefix shingle of each text.

    Common shingles already have a known leader and do not need grouping, so their keys are salted
    to avoid skewed partitions.
    """
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in iter_chunk_slices(full_batch["text"])
    ):
        prefix_arrays = []
        sets = shingle_sets(batch["text"], similarity.width)
        for key_id, shingles in zip(batch["key_id"].to_numpy(), sets, strict=True):
            counts, leaders = common.value.look_up(shingles)
            prefix = np.argsort(counts, kind="stable")[
                : similarity.prefix_length(len(shingles))
            ]
            is_common = counts[prefix] > 0
            set_id = np.full(len(prefix), fingerprint(shingles)[0])
            salted_shingles = shingles[prefix] ^ (key_id * is_common)
            prefix_arrays.append(
                np.stack([salted_shingles, set_id, leaders[prefix], is_common])
            )
        shingle, set_id, leader, is_common = np.hstack(prefix_arrays)
        leader = pa.array(leader, mask=is_common == 0)
        yield pa.record_batch({"shingle": shingle, "set_id": set_id, "leader": leader})
