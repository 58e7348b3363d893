"""Replay a stored table through a streaming job to backfill the job's live tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col
from pyspark.sql.streaming import StreamingQuery

from rainledger.folders import Folder
from rainledger.sources.landing import ParquetInbox, Landing
from rainledger.workspace import scratch_folder


def replay(
    df: DataFrame,
    arrival_col: str,
    source_factory: Callable[[Folder], ParquetInbox | Landing],
    start_job: Callable[[DataFrame], StreamingQuery],
    **options: str,
) -> None:
    """Replay ``df`` unchanged in two chunks ordered by ``arrival_col``, running the job on each.

    The job stops after the first chunk and resumes from its checkpoint for the second, just as it
    would between two scheduled runs. The temporary input files are deleted afterwards.
    ``options`` are passed to Spark's file source.
    """
    position = col(arrival_col).cast("long")
    (split_point,) = df.agg(avg(position)).first()
    with scratch_folder(df.sparkSession) as folder:
        source = source_factory(folder)
        for chunk_filter in (position <= split_point, position > split_point):
            source.append(df.filter(chunk_filter))
            start_job(source.stream(**options)).awaitTermination()
