"""Helpers for writing streams to tables and deduplicating redelivered rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from hirelake.lake import Lake
from hirelake.session import with_settings

# Use RocksDB because the streams keep state for every key seen, which would outgrow the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available data in micro-batches with `write_batch`, then stop.

    The checkpoint is stored in the lake under `name`, so the next call resumes from it. After an interruption
    the last micro-batch is replayed with the same id, so `write_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    with with_settings(stream.sparkSession, STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", lake.streams(f"{name}/progress"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it, with `aggregates` over that batch's rows.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas partial aggregation combines
    them before the shuffle. A key is new as long as all its rows have the same micro-batch timestamp.
    """
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        with_batch_time.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )
