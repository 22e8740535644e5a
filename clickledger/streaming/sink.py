"""A streaming sink that commits each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.frames import union_by_name
from clickledger.sources.scratch import temporary_steps
from clickledger.sources.store import Transaction, Store


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default, the job processes all available data and returns.

    `files_per_batch` limits the micro-batch size. Setting `every` to a processing-time interval,
    such as `"5 minutes"`, keeps the job running.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def write_stream_to_store(
    store: Store,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger: Pace,
) -> None:
    """Run the stream, calling `process_batch` on each micro-batch in its own store transaction.

    The commit records the batch ID. If the job stops after the commit but before Spark checkpoints
    the batch as complete, the replayed batch is skipped.
    """
    checkpoint_path = store.root / "_stream"
    if (
        "batch_id" in store.snapshot().progress
        and not (checkpoint_path / "metadata").is_file()
    ):
        raise RuntimeError(
            f"The stream's offsets at {checkpoint_path.uri} are gone; start again with a new output folder"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().progress.get("batch_id", -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_steps(), store.commit() as txn:
            process_batch(txn, batch)
            txn.progress["batch_id"] = batch_id

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path.uri)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, one struct column each, so that they share batches, offsets and commits."""
    return union_by_name(
        *(stream.select(F.struct("*").alias(name)) for name, stream in streams.items())
    )


def get_stream_rows(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a `multiplex_streams` micro-batch."""
    return batch.where(F.isnotnull(name)).select(f"{name}.*")
