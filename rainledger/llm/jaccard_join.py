"""Exact Jaccard similarity self-join over word shingles, using prefix trees.

1. In a single pass, fingerprint each document's shingle set to deduplicate identical sets, and
   find the corpus's common shingles, which define a global ordering.
2. Partition the candidate sets into tiles of bounded size (see ``jaccard_cells``). Large clusters
   of near-duplicates are linked beforehand (see ``jaccard_families``).
3. Build and probe a trie for each tile (see ``jaccard_tiles``). Tiles emit per-set link counts and
   a spanning forest instead of the matching pairs.
4. Merge the forests into connected components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rainledger.llm.arrays import partial_batch, iter_chunk_slices
from rainledger.llm.jaccard_cells import (
    SimilarityConfig,
    assign_cells,
    assign_tiles,
    fingerprint,
)
from rainledger.llm.jaccard_families import find_chain_links, find_clique_links
from rainledger.llm.jaccard_tiles import link_tiles
from rainledger.llm.ranking import with_random_sort_key
from rainledger.llm.rows import (
    KEY,
    pack_row,
    key_columns,
    select_keyed_texts,
    null_to_empty,
    unpack_row,
)
from rainledger.llm.sharing import broadcast_with_code
from rainledger.llm.shingle_sets import (
    CommonShingles,
    find_frequent_values,
    locate,
    shingle_sets,
)
from rainledger.llm.skew import salted_join, salt, salt_bitmask
from rainledger.operators.components import with_components
from rainledger.workspace import materialize

SETS_PER_CHUNK = 256
# Caps the broadcast shingle ordering at 6 MB.
MAX_COMMON_SHINGLES = 1 << 18

# A shingle is counted only where at least this many texts contain it within a chunk of this size.
_COMMON_FROM_TEXTS = 4
_COUNTING_BYTES = 8 << 20

# Each row holds statistics for either a document's shingle set or a common shingle.
_CENSUS = pa.schema(
    dict.fromkeys(["doc_id", *KEY, "size", "set_id", "set_check"], pa.int64())
    | dict.fromkeys(["shingle", "texts", "leader"], pa.int64())
)
_SET = ["set_id", "set_check"]


def group_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sets_per_chunk: int = SETS_PER_CHUNK,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by the distinct ``width``-word shingles of its full ``text``,
    compared by 64-bit hash; a shorter text forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest ID in the
    document's connected component, and ``n_links`` counts the other rows directly linked to it.
    Setting ``count_links=False`` omits that column, which saves work on large, sparse clusters.

    There is one output row per input row, and empty input gives empty output. Null texts and texts
    without words have no links. Duplicate rows are linked like any other identical documents. Null
    IDs sort last, so ``component_id`` is null only if every ID in the component is null. Other
    columns are ignored.
    """
    return _group_documents(docs, width, threshold, sets_per_chunk, count_links).drop(
        *KEY, "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest ID in each :func:`group_similar` component.

    The schema is unchanged. Texts without words are kept, but rows with the same ID and text are
    still reduced to one.
    """
    grouped = _group_documents(
        docs, width, threshold, sets_per_chunk, count_links=False
    )
    canonical_keys = grouped.where("is_first").select(*KEY)
    canonical_docs = with_random_sort_key(
        pack_row(docs, *key_columns()).join(canonical_keys, KEY, "left_semi"), seed=0
    )
    ranked = canonical_docs.withColumn(
        "copy", row_number().over(Window.partitionBy(*KEY).orderBy("tie"))
    )
    return unpack_row(ranked.where(col("copy") == 1))


def _group_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    sets_per_chunk: int,
    count_links: bool,
) -> DataFrame:
    """Compute the :func:`group_similar` result, plus each row's key and ``is_first`` flag."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    similarity = SimilarityConfig(width, Fraction(threshold).limit_denominator())
    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id, *key_columns(), null_to_empty("text").alias("text")
    )
    shingle_stats = materialize(
        keyed_docs.mapInArrow(
            partial(_compute_shingle_stats, width=width), from_arrow_schema(_CENSUS)
        )
    )
    doc_stats = shingle_stats.dropna(subset="size").select(
        "doc_id", *KEY, *_SET, "size", salt(*KEY)
    )
    common = broadcast_with_code(
        docs.sparkSession, _collect_common_shingles(shingle_stats)
    )

    doc_key = struct(*KEY, "doc_id")
    sets = materialize(
        doc_stats.where(col("size") > 0)
        .groupBy(*_SET, "size")
        .agg(F.min(doc_key).alias("first"), count("*").alias("copies"), salt_bitmask())
        .select("*", "first.*", monotonically_increasing_id().alias("node"))
    )
    cells = assign_cells(
        select_keyed_texts(docs), sets, common, similarity, sets_per_chunk
    )
    links = _find_links(docs, cells, common, similarity, count_links)

    docs_with_links = salted_join(doc_stats, _merge_links(sets, links), _SET, "left")
    canonical_key = coalesce("first", doc_key)
    grouped = docs_with_links.select(
        "doc_id",
        *KEY,
        col("size").alias("n_shingles"),
        canonical_key.doc_id.alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_key == doc_key).alias("is_first"),
    )
    return grouped if count_links else grouped.drop("n_links")


def _collect_common_shingles(shingle_stats: DataFrame) -> CommonShingles:
    frequencies = shingle_stats.dropna(subset="shingle").groupBy("shingle")
    frequencies = frequencies.agg(
        F.sum("texts").alias("texts"), F.min("leader").alias("leader")
    )
    top = (
        frequencies.orderBy(desc("texts"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    return CommonShingles(
        *(column.to_numpy() for column in top.sort_by("shingle").columns)
    )


def _find_links(
    docs: DataFrame,
    cells: DataFrame,
    common: Broadcast,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return rows with a ``node``, a partial ``links`` count and a ``root`` connected to it."""
    members = materialize(
        assign_tiles(cells.withColumn("family", lit(None).cast("long")))
    )
    skewed_members = members.where("crowded")
    if skewed_members.isEmpty():
        return materialize(link_tiles(docs, members, common, similarity))
    if count_links:
        family_links = find_clique_links(docs, skewed_members, similarity)
    else:
        family_links = find_chain_links(docs, skewed_members, common, similarity)
    families = family_links.select("node", col("root").alias("family"))
    members = materialize(
        assign_tiles(materialize(cells.join(families, "node", "left")))
    )
    return materialize(link_tiles(docs, members, common, similarity)).unionByName(
        family_links
    )


def _merge_links(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked set's total ``n_links`` and the ``first`` document of its component."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_sets = sets.join(degrees, "node", "left").where(n_links > 0)
    linked_sets = linked_sets.select(
        "node", *_SET, "salts", "first", n_links.alias("n_links")
    )
    forest = links.where(col("node") != col("root")).select("node", "root")
    components = materialize(with_components(linked_sets, forest)).select(
        "*", salt("node")
    )
    canonical_keys = components.groupBy("component").agg(
        F.min("first").alias("first"), salt_bitmask()
    )
    return salted_join(components.drop("first"), canonical_keys, ["component"])


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size and fingerprint, plus partial counts of common shingles."""
    for full_batch in batches:
        for batch in (
            full_batch[chunk]
            for chunk in iter_chunk_slices(full_batch["text"], _COUNTING_BYTES)
        ):
            sets = list(shingle_sets(batch["text"], width))
            sizes = np.array([len(shingles) for shingles in sets])
            set_ids, checksums = np.array(
                [fingerprint(shingles) for shingles in sets]
            ).T
            id_cols = {name: batch[name] for name in ("doc_id", *KEY)}
            yield partial_batch(
                _CENSUS, **id_cols, size=sizes, set_id=set_ids, set_check=checksums
            )

            shingles = np.concatenate(sets)
            frequent = find_frequent_values(shingles, _COMMON_FROM_TEXTS)
            shingle_idx, frequent_idx = locate(shingles, frequent)
            leaders = np.full(len(frequent), np.iinfo(np.int64).max)
            np.minimum.at(leaders, frequent_idx, np.repeat(set_ids, sizes)[shingle_idx])
            counts = np.bincount(frequent_idx)
            yield partial_batch(_CENSUS, shingle=frequent, texts=counts, leader=leaders)
