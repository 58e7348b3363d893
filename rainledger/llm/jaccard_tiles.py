"""Join the shingle sets of each *tile* (a pair of chunks) within a single task."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

from rainledger.llm.jaccard_cells import SimilarityConfig
from rainledger.llm.rows import KEY, filter_texts_by_key
from rainledger.llm.set_trie import SetTrie
from rainledger.llm.shingle_sets import (
    CommonShingles,
    find_frequent_values,
    locate,
    shingle_sets,
)
from rainledger.llm.skew import shuffle_partitions
from rainledger.operators.components import smallest_reachable


def link_tiles(
    docs: DataFrame, members: DataFrame, common: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Return the per-tile ``links`` count and component ``root`` of each linked ``node``."""
    texts = filter_texts_by_key(docs, members).dropDuplicates(KEY)
    partner = explode(sequence("first_partner", "last_partner"))
    replicated = texts.join(members, KEY).withColumn("partner", partner)
    build_chunk = least("chunk", "partner")
    probe_chunk = greatest("chunk", "partner")
    # Distribute a cell's tiles round-robin; hashing would put several full tiles in one task.
    num_partitions = shuffle_partitions(docs)
    tile_idx = (
        F.hash("cell") + shiftright(probe_chunk * (probe_chunk + 1), 1) + build_chunk
    )
    tiles = replicated.select(
        pmod(tile_idx, lit(num_partitions)).cast("int").alias("task"),
        build_chunk.alias("stored_chunk"),
        probe_chunk.alias("probing_chunk"),
        coalesce("family", "node").alias("family"),
        *("cell", "chunk", "node", "copies", "earlier", "text"),
    ).repartitionById(num_partitions, "task")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, common.value, similarity)

    by_tile = tiles.groupBy("task", "cell", "stored_chunk", "probing_chunk")
    return by_tile.applyInArrow(join_tile, "node long, root long, links long")


def _join_tile(
    tile: pa.Table, common: CommonShingles, similarity: SimilarityConfig
) -> pa.Table:
    """Build a trie from one chunk's sets and probe it with the other chunk's sets."""
    chunk, nodes, copies = (
        tile[name].to_numpy() for name in ("chunk", "node", "copies")
    )
    build_idx = np.flatnonzero(chunk == tile["stored_chunk"][0].as_py())
    probe_idx = np.flatnonzero(chunk == tile["probing_chunk"][0].as_py())
    family = tile["family"].to_numpy()
    is_candidate = _first_shared_cell_mask(tile["earlier"].to_pylist()) & (
        family[:, None] != family
    )
    is_candidate &= (chunk[:, None] != chunk) | (nodes[:, None] > nodes)
    is_linked = is_candidate[np.ix_(probe_idx, build_idx)]
    if is_linked.any():
        sets = list(shingle_sets(tile["text"].combine_chunks(), similarity.width))
        sizes = np.array([len(shingles) for shingles in sets])
        paths = _build_trie_paths(sets, common)
        trie = SetTrie([paths[i] for i in build_idx], sizes[build_idx])
        is_linked &= trie.similar(
            [paths[i] for i in probe_idx], sizes[probe_idx], similarity.threshold
        )

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[probe_idx] += is_linked @ copies[build_idx]
    link_counts[build_idx] += copies[probe_idx] @ is_linked
    probe_hits, build_hits = np.nonzero(is_linked)
    roots = smallest_reachable(
        np.column_stack([probe_idx[probe_hits], build_idx[build_hits]]), len(nodes)
    )
    # Using the smallest node as the root makes tiles agree more often, leaving fewer edges.
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table(
        {"node": nodes, "root": min_nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _first_shared_cell_mask(earlier_cells: Sequence[list[int]]) -> np.ndarray:
    """Return a pairwise mask that is true where two tile members share no earlier cell."""
    members_by_cell = defaultdict(list)
    for member, cells in enumerate(earlier_cells):
        for cell in cells:
            members_by_cell[cell].append(member)
    mask = np.ones((len(earlier_cells), len(earlier_cells)), bool)
    for members in members_by_cell.values():
        mask[np.ix_(members, members)] = False
    return mask


def _build_trie_paths(
    sets: Sequence[np.ndarray], common: CommonShingles
) -> list[np.ndarray]:
    """Encode each set as sorted shingle ranks following the global order, most frequent first.

    Shingles that appear in only one of the tile's sets cannot add to any overlap and are dropped.
    """
    shared = find_frequent_values(np.concatenate(sets), 2)
    counts, _ = common.look_up(shared)
    ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
    return [np.sort(ranks[locate(shingles, shared)[1]]) for shingles in sets]
