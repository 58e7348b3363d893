"""``foreachBatch`` sinks that write a stream to the tables of a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainledger.sources.store import Store
from rainledger.sources.table import TableSpec
from rainledger.workspace import staged


def start_stream(
    store: Store,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume a query calling ``process_batch`` on each micro-batch of new or updated rows.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it
    processes the available data and stops. Its checkpoint is saved in the store, alongside the
    tables it writes. Spark retries the last micro-batch after a failure, so ``process_batch`` must
    be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (store.folder / "progress" / job_name).path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_upserts(
    store: Store,
    spec: TableSpec,
    updates_df: DataFrame,
    every: str | None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, first applying ``finish`` to the updated rows."""
    table = store.table(spec)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, store.spark) as staged_df:
            table.upsert(finish(staged_df))

    return start_stream(store, spec.name, updates_df, upsert_batch, every)
