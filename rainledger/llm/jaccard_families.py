"""Link large near-duplicate clusters (*families*) in linear time, avoiding all-pairs comparison.

Both strategies return a materialized table with each member's ``node``, the family's smallest node
as ``root``, and the number of other documents in the family as ``links``. Neither reduces recall:
a set left out of a family is still compared with every member in the tile join.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, max_by, struct

from rainledger.llm.jaccard_cells import SimilarityConfig
from rainledger.llm.jaccard_tiles import link_tiles
from rainledger.llm.rows import KEY, filter_texts_by_key
from rainledger.llm.shingle_sets import locate, shingle_sets
from rainledger.llm.skew import salted_join, salt, salt_bitmask
from rainledger.operators.components import with_components
from rainledger.workspace import materialize


def find_clique_links(
    docs: DataFrame, skewed_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find families whose sets all match pairwise because they are close to one cell's *core*.

    The core contains the shingles found in a majority of the sets in the cell's first chunk. A set
    that is close to several cores is assigned to the largest family.
    """

    def find_core(chunk: pa.Table) -> pa.Table:
        sets = list(shingle_sets(chunk["text"].combine_chunks(), similarity.width))
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        return pa.table(
            {"cell": chunk["cell"][:1], "core": [shingles[2 * counts > len(sets)]]}
        )

    texts = materialize(filter_texts_by_key(docs, skewed_members).dropDuplicates(KEY))
    chunks = texts.join(skewed_members, KEY).select(
        "cell", "chunk", "node", "copies", "text"
    )
    first_chunks = chunks.filter(col("chunk") == 0).groupBy("cell")
    cores = materialize(
        first_chunks.applyInArrow(find_core, "cell long, core array<long>")
    )
    replicated_cores = materialize(
        skewed_members.select("cell", "chunk").distinct()
    ).join(cores, "cell")
    filter_close = partial(_filter_close_members, similarity=similarity)
    close_members = materialize(
        chunks.groupBy("cell", "chunk")
        .cogroup(replicated_cores.groupBy("cell", "chunk"))
        .applyInArrow(filter_close, "cell long, node long, copies long")
    ).select("*", salt("node"))
    family_sizes = close_members.groupBy("cell").agg(
        count("*").alias("sets"), salt_bitmask()
    )
    largest_family = max_by("cell", struct("sets", "cell")).alias("family")
    by_set = salted_join(close_members, family_sizes, ["cell"]).groupBy(
        "node", "copies"
    )
    return _build_clique_links(by_set.agg(largest_family))


def find_chain_links(
    docs: DataFrame,
    skewed_members: DataFrame,
    common: Broadcast,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find connected families by comparing each chunk only with itself and adjacent chunks.

    This finds sparser families than :func:`find_clique_links`, but not every pair must match.
    """
    adjacent_bounds = {
        "first_partner": greatest("first_partner", col("chunk") - 1),
        "last_partner": least("last_partner", col("chunk") + 1),
    }
    chain_members = skewed_members.withColumns(adjacent_bounds).filter(
        "first_partner <= last_partner"
    )
    forest = link_tiles(docs, chain_members, common, similarity).select("node", "root")
    components = with_components(
        skewed_members.select("node", "copies").distinct(), forest
    )
    return _build_clique_links(components.withColumnRenamed("component", "family"))


def is_close_to_core(
    shingles: np.ndarray, core: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether a set is close enough to the sorted ``core`` to match every other such set.

    The intersection of two sets contains at least the core minus their missing shingles, and their
    union at most the core plus their extra shingles. Each set may use half of the slack allowed by
    the threshold.
    """
    num_shared = len(locate(shingles, core)[0])
    num_missing = len(core) - num_shared
    num_extra = len(shingles) - num_shared
    return 2 * (num_missing + threshold * num_extra) <= (1 - threshold) * len(core)


def _filter_close_members(
    chunk: pa.Table, cores: pa.Table, *, similarity: SimilarityConfig
) -> pa.Table:
    core = cores["core"].combine_chunks().flatten().to_numpy()
    sets = shingle_sets(chunk["text"].combine_chunks(), similarity.width)
    is_close = [
        is_close_to_core(shingles, core, similarity.threshold) for shingles in sets
    ]
    return chunk.select(["cell", "node", "copies"]).filter(
        pa.array(is_close, pa.bool_())
    )


def _build_clique_links(members: DataFrame) -> DataFrame:
    members = materialize(members).select("*", salt("node"))
    families = members.groupBy("family").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents"), salt_bitmask()
    )
    link_count = (col("documents") - col("copies")).alias("links")
    links = salted_join(members, families, ["family"]).select(
        "node", "root", link_count
    )
    return materialize(links.filter(col("links") > 0))
