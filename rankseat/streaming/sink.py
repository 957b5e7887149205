"""Streaming sink that updates a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rankseat.filesystem import HadoopPath
from rankseat.plans.scratch import scratch_scope
from rankseat.sources.store import InitialTables, Store, Transaction

# A running stream expires old versions, but retains this many so that active readers can finish.
RETAINED_VERSIONS = 64


def commit_each_batch(
    stream: DataFrame,
    store: Store,
    initial_tables: InitialTables,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Run ``process_batch`` in one transaction per micro-batch. The caller sets the trigger.

    Version 0 holds ``initial_tables``, and batch n is committed as version n + 1. If Spark replays
    an already committed batch after a restart, the tables are left unchanged. The checkpoint is
    kept in the store's folder because the two are only valid together.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.snapshot().version == batch_id + 1:
            # Stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.transaction(batch_id + 1) as transaction:
            process_batch(batch, transaction)
        if transaction.version % RETAINED_VERSIONS == 0:
            store.expire(RETAINED_VERSIONS)

    store.set_up(initial_tables)
    checkpoint_path = f"{store.folder}/_checkpoint"
    snapshot = store.snapshot()
    checkpoint_missing = (
        snapshot.version > 0 and not HadoopPath(store.spark, checkpoint_path).exists()
    )
    if checkpoint_missing or not all(name in snapshot for name in initial_tables):
        raise ValueError(
            f"{store.folder} belongs to another job or has lost its checkpoint."
        )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(commit_batch)
