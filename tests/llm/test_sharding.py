"""Tests that shards have balanced row counts, contiguous slots and the overall source mix."""

import zlib
from collections import Counter, defaultdict

from rainledger.llm import queries
from rainledger.llm.sharding import interleave_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)

SOURCES = ["hot"] * 1203 + ["books"] * 400 + [None] * 81 + ["rare"] * 8


def make_source_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, source string")


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_shard_and_its_prefix_match_source_distribution(spark):
    rows = interleave_shards(make_source_df(spark, enumerate(SOURCES)), 8).collect()
    assert_balanced_and_contiguous(rows, 8)
    shard_counts = Counter((row.shard, row.source) for row in rows)
    prefix_counts = Counter((row.shard, row.source) for row in rows if row.slot < 40)
    for source, count in Counter(SOURCES).items():
        for shard in range(8):
            assert abs(shard_counts[shard, source] - count / 8) < 2
            assert abs(prefix_counts[shard, source] - 40 * count / len(SOURCES)) < 2


def test_layout_depends_on_seed_but_not_partitioning(spark):
    docs = make_source_df(spark, enumerate(SOURCES))
    layout = set(interleave_shards(docs, 8).collect())
    assert set(interleave_shards(docs.repartition(5), 8).collect()) == layout
    assert len(set(interleave_shards(docs, 8, seed=1).collect()) & layout) < 20


def test_distributes_duplicate_documents_across_shards(spark):
    rows = interleave_shards(
        make_source_df(spark, [(n // 2, "web") for n in range(1000)]), 8
    ).collect()
    assert len({(row.doc_id, row.shard) for row in rows}) > 900


def test_sharding_preserves_all_sample_documents(spark, sample_dir, sample_texts):
    rows = sorted(queries.stratified_shards(spark, sample_dir).collect())
    assert_balanced_and_contiguous(rows, 8)
    encoded = [text.encode() for text in sample_texts]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(b) + 1, zlib.crc32(b)) for b in encoded
    ]


def test_handles_edge_case_rows(spark):
    rows = interleave_shards(
        make_edge_case_documents(spark).withColumnRenamed("lang", "slot"), 20
    ).collect()
    assert_extra_columns_preserved(rows)
    assert_balanced_and_contiguous(rows, 20)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert interleave_shards(documents(spark, []), 8).collect() == []
