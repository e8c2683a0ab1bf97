"""Write a stream to a store with exactly-once semantics for each micro-batch.

No job sets a watermark: rows may be days late, and none may be dropped. State that must retain
every key is therefore stored on disk, in RocksDB or in the store's own tables.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.scratch import staging_scope
from placemill.sources.store import Commit, Store

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. Uses `availableNow` if `poll_seconds` is unset."""

    files_per_batch: int = 10_000
    poll_seconds: float | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], None],
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run `process_batch` on each micro-batch in its own commit, resuming from the checkpoint.

    The commit records the batch ID. If the query stops after the commit but before Spark's own
    checkpoint, the batch is replayed to a no-op sink, as Spark must evaluate it to update its state.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(store.spark), store.commit() as commit:
            process_batch(batch_df, commit)
            commit.report["batch_id"] = batch_id

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.report.get("batch_id", -1):
            commit_batch(batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    with _with_default_settings(store.spark, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{store.root.uri}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.outputs:
        # No files have arrived yet. Commit an empty batch so the output tables exist for readers.
        commit_batch(store.spark.createDataFrame([], stream_df.schema), -1)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
