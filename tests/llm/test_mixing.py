"""Test that the budget is allocated across sources by weight, subject to the epoch cap."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rainledger.llm import queries
from rainledger.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    explode_copies,
    word_count,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    names = ("é", None, "a", "Z", "a", "b")
    sources = spark.createDataFrame([(name,) for name in names], "source string")
    weights = dict(assign_round_robin_weights(sources, (1, 2, 3)).collect())
    assert weights == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = (
        ["tiny"] * 2 + ["small"] * 9 + ["mid"] * 20 + ["big"] * 64 + ["unwanted"] * 5
    )
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    weights = [
        ("tiny", 1),
        ("small", 1),
        ("mid", 1),
        ("big", 1),
        ("absent", 5),
        ("unwanted", 0),
    ]
    weights = spark.createDataFrame(weights, "source string, weight int")
    plan = plan_mix(docs, weights, lit(10))
    rows = plan.collect()

    # Of the 1000 budget, "tiny" is capped at 60 instead of 250. That leaves 313 each for the
    # others, which exceeds the cap for "small".
    targets = {"tiny": 60, "small": 270, "mid": 335, "big": 335, "unwanted": 0}
    assert {row.source: row.target for row in rows} == targets
    copies = {
        source: {row.copies for row in rows if row.source == source}
        for source in targets
    }
    assert copies == {
        "tiny": {3},
        "small": {3},
        "mid": {1, 2},
        "big": {0, 1},
        "unwanted": {0},
    }
    source_counts = Counter(row.source for row in explode_copies(plan).collect())
    assert source_counts == {"tiny": 6, "small": 27, "mid": 33, "big": 33}

    assert set(plan_mix(docs.repartition(5), weights, lit(10)).collect()) == set(rows)
    assert set(plan_mix(docs, weights, lit(10), seed=1).collect()) != set(rows)


def test_caps_every_source_when_budget_exceeds_capacity(spark):
    docs = documents(spark, ["a b", "c"])
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, [1]), word_count("text"), budget_share=10
    )
    assert [(row.target, row.copies) for row in plan.collect()] == [(9, 3), (9, 3)]


def test_sample_data_meets_source_targets(spark, sample_dir, sample_table):
    rows = sorted(queries.source_mixture(spark, sample_dir).collect())
    docs = sample_table("documents")
    assert [row.size for row in rows] == [
        len(doc["text"].encode().split()) for doc in docs
    ]
    sources = sorted({doc["source"] for doc in docs})
    rows_by_source = {
        s: [r for r, doc in zip(rows, docs, strict=True) if doc["source"] == s]
        for s in sources
    }
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = brute_force.allocate_by_water_filling(
        sizes, {s: n % 3 + 1 for n, s in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        sampled_size = sum(row.taken for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumnRenamed("lang", "target")
    rows = plan_mix(
        docs, assign_round_robin_weights(docs, (1, 2, 3)), word_count("text")
    ).collect()
    assert_extra_columns_preserved(rows)
    expected = [
        (doc_id, len((text or "").split())) for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(expected)
    targets = {
        "books": 3 * 192,
        "Ü": 3 * 3,
        None: 3 * 64,
        "web": 60_192 - 2 * (192 + 3 + 64),
    }
    assert {row.source: row.target for row in rows} == targets

    empty_df = documents(spark, [])
    assert (
        plan_mix(
            empty_df, assign_round_robin_weights(empty_df, [1]), word_count("text")
        ).collect()
        == []
    )
