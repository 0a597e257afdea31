"""Start checkpointed streaming queries and await their termination."""

import threading
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelspark.sources.keyed_table import MergeRule, ParquetTable

# A message can be redelivered at any time, so state has no TTL. RocksDB keeps it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.02
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Trigger:
    """Trigger settings for a streaming job. By default, it processes the data available at startup and stops.

    With an ``interval`` such as ``"1 minute"``, the job keeps polling. ``max_batches`` stops a ``foreachBatch``
    job after that many micro-batches.
    """

    interval: str | None = None
    max_batches: int | None = None


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a message stream by offset, regardless of how late a redelivery arrives.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle.
    Otherwise, a message stuck in a redelivery loop would send all its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["msg_offset"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["msg_offset"]
    )


def append_to_table(
    stream: DataFrame, output_dir: str, trigger: Trigger = Trigger()
) -> DataFrame:
    """Append a stream's rows exactly once to ``<output_dir>/table``, and return that table."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/table")
    _start_query(
        stream.sparkSession, writer, f"{output_dir}/progress", trigger
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{output_dir}/table")


def upsert_aggregates(
    aggregates: DataFrame, key: str, output_dir: str, trigger: Trigger = Trigger()
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``<output_dir>/table``, and return that table."""
    table = ParquetTable(aggregates.sparkSession, f"{output_dir}/table", MergeRule(key))
    upsert_each_batch(
        aggregates, table.upsert, f"{output_dir}/progress", trigger, "update"
    )
    return table.read()


def upsert_each_batch(
    stream: DataFrame,
    upsert: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger: Trigger,
    mode: str = "append",
) -> None:
    """Upsert each micro-batch. If there are none, upsert an empty DataFrame to create any missing tables."""
    if not for_each_batch(
        stream, lambda batch, _: upsert(batch), checkpoint_dir, trigger, mode
    ):
        upsert(stream.sparkSession.createDataFrame([], stream.schema))


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
    mode: str = "append",
) -> int:
    """Call ``process_batch`` with each micro-batch and its batch ID, and return the number of batches processed.

    After a stop or a crash, the last batch is replayed on restart.
    """
    batch_count, limit_reached, query_holder = 0, threading.Event(), []

    def process_and_count(batch: DataFrame, batch_id: int) -> None:
        nonlocal batch_count
        process_batch(batch, batch_id)
        batch_count += 1
        if batch_count == trigger.max_batches:
            limit_reached.set()
            # Block until the query is stopped, or it would start another batch.
            while not query_holder or query_holder[0].isActive:
                time.sleep(_POLL_SECONDS)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_and_count)
    query = _start_query(stream.sparkSession, writer, checkpoint_dir, trigger)
    query_holder.append(query)
    if trigger.max_batches:
        while query.isActive and not limit_reached.wait(_POLL_SECONDS):
            continue
        query.stop()
    query.awaitTermination()
    return batch_count


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query, temporarily applying defaults for unset state store configs. The query keeps its own copy."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return (
                writer.trigger(**trigger_options)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
