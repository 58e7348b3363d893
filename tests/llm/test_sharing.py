"""Tests that the operators' broadcast values can be unpickled without this package installed."""

import pickle
import subprocess
import sys

import numpy as np
import pytest

from rainledger.llm.jaccard_join import group_similar
from rainledger.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import documents, generate_text

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = "import pickle, sys; sys.modules['rainledger'] = None; pickle.load(sys.stdin.buffer)"


def scored(docs):
    return score_toxicity(docs, ToxicityModel(np.array([7]), np.array([1.0]), bias=0.0))


@pytest.mark.parametrize("operator", [scored, group_similar])
def test_broadcast_values_unpickle_without_package(spark, monkeypatch, operator):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    operator(documents(spark, [generate_text(1, 20)]))
    (payload,) = payloads
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=payload,
        check=True,
    )
