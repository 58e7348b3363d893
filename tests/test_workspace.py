"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rainledger.plans.together import run_concurrently
from rainledger.workspace import materialize, get_checkpoint_folder, staged


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_session_without_checkpoint_folder(master: str):
    """Return a stub SparkSession with no checkpoint directory configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert get_input_folder(materialized_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert materialized_df.count() == 3


def test_staged_results_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staged(spark.range(3)) as staged_df:
        folder = get_input_folder(staged_df)
        assert folder.exists()
        raise ZeroDivisionError
    assert not folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session_without_checkpoint_folder(master))


def test_local_mode_reuses_temporary_checkpoint_dir():
    session = make_session_without_checkpoint_folder("local[2]")
    assert get_checkpoint_folder(session).path == get_checkpoint_folder(session).path


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
