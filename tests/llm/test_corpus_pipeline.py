"""Test that each pipeline stage takes effect and passes all retained rows downstream."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rainledger.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

CLEAN, TOXIC = range(100, 220), range(220, 260)
COPY, NEAR_COPY, LEAK = 300, 301, 302


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    # "grobnik" is a synthetic stand-in for a toxic word.
    texts = {
        n: generate_text(n, 100) + " grobnik" * (n in TOXIC) for n in [*CLEAN, *TOXIC]
    }
    texts |= {
        COPY: texts[100],
        NEAR_COPY: f"{texts[101]} more",
        LEAK: f"See: {generate_text(3, 30)}",
    }
    sources = ["books"] * 2 + ["web"] * 3 + ["wiki"]
    tables = {
        "documents": (
            [(n, text, "en", sources[n % 6]) for n, text in texts.items()],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(n, int(n in TOXIC)) for n in range(110, 250)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, generate_text(3, 30))], "item_id long, text string"),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def stage_results(spark, docs, corpus_dir):
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def test_each_stage_filters_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = stage_results(spark, docs, corpus_dir)
    ids = {name: sorted(row.doc_id for row in rows) for name, rows in results.items()}
    assert ids["toxicity"] == [*CLEAN, COPY, NEAR_COPY, LEAK]
    assert ids["near_duplicates"] == [*CLEAN, LEAK]
    assert ids["decontamination"] == [*CLEAN]
    assert Counter(row.source for row in results["mixing"]) == {
        "books": 20,
        "web": 40,
        "wiki": 60,
    }
    assert ids["sharding"] == ids["mixing"]
    assert Counter(row.shard for row in results["sharding"]) == dict.fromkeys(
        range(8), 15
    )
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        results["sharding"]
    )


def test_handles_edge_case_rows_and_output_column_collisions(spark, corpus_dir):
    colliding_names = (
        "score",
        "predicted",
        "contaminated",
        "n_words",
        "size",
        "copies",
        "extra_2",
    )
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(colliding_names, lit("mine"))
    )
    results = stage_results(spark, docs, corpus_dir)
    id_counts = Counter(row.doc_id for row in results["decontamination"])
    assert id_counts == Counter([1, 2, 3, 4, None, None, 6, 6, 8, -9])
    assert_extra_columns_preserved(results["sharding"])
    assert {row[name] for row in results["sharding"] for name in colliding_names} == {
        "mine"
    }


def test_empty_input_produces_no_shards(spark, corpus_dir):
    assert not any(stage_results(spark, documents(spark, []), corpus_dir).values())
