"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from understudy.session import cached, with_settings
from understudy.sources.warehouse import Warehouse

# Use RocksDB to keep streaming state on executor disks instead of the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    store: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``store`` with each micro-batch and its recipe (idempotency key).

    When Spark replays the last batch after a restart, outputs that have already committed its recipe
    skip it. ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If it is omitted,
    the query processes all available input and stops.
    """
    checkpoint_path = warehouse.stream_folder(name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.files.read_json(f"{checkpoint_path}/metadata")["id"]
        store(batch_df, f"{query_id}/{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    with with_settings(warehouse.spark, STATE_STORE_SETTINGS):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def computed_once(
    store: Callable[[DataFrame, str], object],
) -> Callable[[DataFrame, str], None]:
    """Wrap ``store`` so that each micro-batch is cached and materialised first.

    A stateful query only updates its state when a batch is evaluated, so this is needed even if every output skips it.
    """

    def materialise_and_store(batch_df: DataFrame, recipe: str) -> None:
        with cached(batch_df):
            batch_df.count()
            store(batch_df, recipe)

    return materialise_and_store


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late the duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
