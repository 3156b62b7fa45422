"""Helpers for starting streaming jobs.

Records can arrive hours or days late and must still be processed, so no job uses a watermark. Jobs with
one state row per result use Spark's on-disk state store. Jobs that must retain raw rows store them in
day-partitioned tables, and each micro-batch scans only the affected partitions and shuffles only the affected
keys. Jobs compact their tables incrementally, so a batch or a reader opens a bounded number of loads.

Every write is labelled with its micro-batch and is idempotent. Spark replays an unfinished batch
on restart, so no row is lost or duplicated.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringledger.storage.tables import KeyedTable

# Use on-disk RocksDB state and incremental changelog checkpoints unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or changed rows and its label, checkpointing in `folder`.

    If `every` is a trigger interval such as `"1 minute"`, the job runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    sc = stream.sparkSession.sparkContext
    settings = dict(STATE_SETTINGS)
    if sc.master.startswith("local"):
        # Each shuffle partition opens a state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _temporary_session_defaults(stream.sparkSession, settings):
        return writer.foreachBatch(
            lambda batch, batch_id: process_batch(batch, f"batch{batch_id}")
        ).start()


def start_upserts(
    aggregates: DataFrame, folder: str, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Start a job that upserts the changed rows of a streaming aggregation into `table`."""

    def process_batch(updates: DataFrame, label: str) -> None:
        if table.has_load(label):
            # This replayed batch is already committed, but Spark only updates its state if the batch is evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            table.tidy(label)
            table.upsert(updates, label)

    return start_job(aggregates, folder, process_batch, every)


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup, so it retains them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
