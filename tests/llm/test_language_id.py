"""Test that the byte-level network learns to identify languages and scores the full text."""

import numpy as np
import pyarrow as pa
import pytest

from rainledger.llm import queries
from rainledger.llm.byte_network import ByteNetwork
from rainledger.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    # Two synthetic languages: one lowercase and one uppercase.
    rows = [(n, generate_text(n, 60), "small", "web") for n in range(30)]
    rows += [(n, generate_text(n, 60).upper(), "capital", "web") for n in range(30, 40)]
    rows += [
        (40, "words", None, "web"),
        (41, "123", "digits", "web"),
        (42, None, "none", "web"),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), max_windows=64, steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.random(3, (1, 3), filters=4, dimensions=2, random=rng)
    windows = rng.integers(257, size=(6, 12))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    gradients = network.gradients(windows, labels)
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        parameter[max_index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.03
        )
        parameter[max_index] -= 1e-3


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_table):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_table("documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_prediction_uses_full_text_and_is_batch_independent(model):
    assert model.languages == ["capital", "small"]
    mostly_uppercase = f"{generate_text(1, 1000)} {generate_text(2, 3000).upper()}"
    single_probs = model.probabilities(pa.array([mostly_uppercase]))
    batch_probs = model.probabilities(pa.array(["abc", mostly_uppercase, "def"]))
    assert single_probs[0, 0] == pytest.approx(0.75, abs=0.05)
    np.testing.assert_allclose(batch_probs[1], single_probs[0], rtol=1e-5)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark).withColumnRenamed("lang", "score")
    rows = identify_language(docs, model).collect()
    assert_extra_columns_preserved(rows)
    for row in rows:
        if not (row.text or "").strip():
            assert (row.lang_pred, row.score) == ("und", 0)
        elif row.doc_id != -9:
            assert row.lang_pred == "small"
    assert (
        identify_language(documents(spark, ["12 + 3 😀"]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        identify_language(documents(spark, ["words"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
