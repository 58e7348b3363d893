"""Tests that the sparse model learns toxic words and word pairs and detects them at any position."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainledger.llm import queries
from rainledger.llm.toxicity import (
    FtrlConfig,
    fit_toxicity_model,
    hashed_features,
    log_count_ratios,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def fit_model(spark, examples):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity_model(train_df.drop("toxic"), train_df.drop("text"))


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic insults: "grobnik" is always toxic; "soggy ... teapot" is toxic only in that order.
    phrase_labels = {
        "grobnik": 1,
        "soggy {} teapot": 1,
        "teapot {} soggy": 0,
        "": 0,
        "kettle": 0,
    }
    rows = [
        (
            f"{generate_text(5 * n + phrase_index, 12)} {phrase.format(generate_text(-n, 1))}",
            toxic,
        )
        for n in range(60)
        for phrase_index, (phrase, toxic) in enumerate(phrase_labels.items())
    ]
    return fit_model(spark, [*rows, (None, 0), ("x", None)])


def test_single_step_matches_published_ftrl_update():
    optimizer = FtrlConfig(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1)
    fitted_model = optimizer.fit([np.array([7])], np.array([1]), seed=0)
    # The gradient is -0.5, so the weight is (0.5 - 0.1) / ((1 + 0.5) / 1 + 0.5).
    assert fitted_model.features.tolist() == [7]
    assert [*fitted_model.weights, fitted_model.bias] == pytest.approx([0.2, 0.2])


def test_feature_value_scales_gradient_and_weight():
    optimizer = FtrlConfig(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1)
    fitted_model = optimizer.fit([np.array([7])], np.array([1]), seed=0, values=2.0)
    # The gradient is -1, so the weight is 2 * (1 - 0.1) / ((1 + 1) / 1 + 0.5).
    assert [*fitted_model.weights, fitted_model.bias] == pytest.approx([0.72, 0.2])


def test_log_count_ratio_is_zero_for_equal_class_frequencies():
    examples = [np.array([0, 1]), np.array([0, 2])] * 15
    ratios = log_count_ratios(examples, np.array([0, 1] * 15))
    assert ratios[:4] == pytest.approx([0, np.log(4), np.log(4), 0], abs=1e-6)


def test_detects_words_and_skip_grams_at_any_position(spark, model):
    texts = ["“GROBNIK”!", f"{generate_text(1000, 30_000)} grobnik", "soggy old teapot"]
    texts += ["teapot so soggy", generate_text(1001, 30_000), "soggy", "old teapot"]
    rows = sorted(score_toxicity(documents(spark, texts), model).collect())
    assert [row.predicted for row in rows] == [1, 1, 1, 0, 0, 0, 0]


def test_model_excludes_filler_words_and_pairs(model):
    informative_texts = pa.array(
        ["grobnik", "soggy x teapot", "teapot x soggy", "kettle"]
    )
    assert set(model.features) <= set(hashed_features(informative_texts)[1])


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_table):
    true_labels = {row["doc_id"]: row["toxic"] for row in sample_table("labels")}
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(sample_table("documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.abs(col("toxic") - queries.held_out().cast("int"))
    )
    original_model = queries.train_toxicity_model(docs, labels)
    flipped_model = queries.train_toxicity_model(docs, flipped_labels)
    np.testing.assert_array_equal(original_model.weights, flipped_model.weights)


def test_handles_edge_case_rows(spark, model):
    rows = score_toxicity(
        make_edge_case_documents(spark).withColumnRenamed("lang", "score"), model
    ).collect()
    assert_extra_columns_preserved(rows)
    assert all(0 < row.score < 0.5 for row in rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = fit_model(spark, [])
    assert (
        score_toxicity(documents(spark, ["words"]), untrained_model).first().score
        == 0.5
    )
