"""Tests that pivot search returns the same results as brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rainledger.llm import queries
from rainledger.llm.pivot_search import score_with_early_stopping, top_inner_products
from tests.llm import brute_force


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(2)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(2, 3), (3, 1000), (8, 900_000_000)]
)
def test_blocks_ties_and_large_values_match_brute_force(spark, dimensions, largest):
    rng = random.Random(largest)
    vectors = {
        n: rng.choices(range(-largest, largest + 1), k=dimensions) for n in range(600)
    }
    query_vectors = {n: vectors[n] for n in range(0, 600, 20)}
    result_df = top_inner_products(
        table(spark, query_vectors.items()),
        table(spark, vectors.items()),
        k=5,
        queries_per_block=16,
        candidates_per_block=250,
    )
    assert collect_sorted(result_df) == brute_force.top_inner_products(
        query_vectors, vectors, 5
    )


def test_scoring_stops_early_when_bounds_fall_below_kth_score():
    vectors = np.arange(1000, 0, -1)[:, None]
    tight_bounds = vectors[:, 0] + 1
    loose_bounds = vectors[:, 0] + 1000
    assert (
        len(
            score_with_early_stopping(
                np.array([1]), vectors, np.arange(1000), tight_bounds, k=2
            )
        )
        == 8
    )
    assert (
        len(
            score_with_early_stopping(
                np.array([1]), vectors, np.arange(1000), loose_bounds, k=2
            )
        )
        == 1000
    )


def test_sample_data_matches_brute_force(spark, sample_dir, sample_table):
    rows = sample_table("embeddings")
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    expected = brute_force.top_inner_products(query_vectors, vectors, 20)
    assert collect_sorted(queries.nearest_embeddings(spark, sample_dir)) == expected


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.01]),
        (2, [math.nan]),
        (20, [math.inf]),
        (3, [None]),
        (40, None),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, -64)
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (1, [4]),
        (2, []),
        (3, [0, 1, 9]),
        (None, [9, 9]),
    ]
    vectors_df = table(spark, rows).withColumns({"block": lit("x"), "score": lit("y")})
    query_df = vectors_df.filter("vec_id = 0")
    empty_df = table(spark, [])
    expected = [(0, 1, 1, 3), (0, 2, 3, 2), (0, 3, 2, 0)]
    assert collect_sorted(top_inner_products(query_df, vectors_df, 20)) == expected
    assert collect_sorted(top_inner_products(query_df, empty_df, 20)) == []
    assert collect_sorted(top_inner_products(empty_df, vectors_df, 20)) == []
