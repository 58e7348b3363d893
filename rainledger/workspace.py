"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet rather than cached. A written table survives the
loss of any executor, does not change when a job rewrites the tables it came from, and has a known
size, from which Spark decides whether it may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainledger.folders import Folder


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rainledger-"))
    return Folder(spark, sc.getCheckpointDir())


def new_temp_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path under the checkpoint folder."""
    return get_checkpoint_folder(spark) / f"rainledger-{label}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``folder`` must not already exist."""
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to temporary files that are deleted when the application exits."""
    folder = new_temp_folder(rows.sparkSession, "scratch")
    materialized_df = write_table(rows, folder)
    file_system, path = folder.hadoop()
    file_system.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a unique path under the checkpoint folder and delete it when the context exits."""
    folder = new_temp_folder(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, path = folder.hadoop()
        file_system.delete(path, True)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` to temporary files that are deleted when the context exits.

    A streaming job passes its own ``spark`` session to read them back, because the micro-batch
    session may have adaptive query execution disabled.
    """
    with scratch_folder(spark or rows.sparkSession) as folder:
        yield write_table(rows, folder)
