"""Helpers for running streaming queries that write to a warehouse."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swapflow.functions.times import EPOCH, MILLISECOND, format_duration
from swapflow.session import temporary_settings
from swapflow.storage import files
from swapflow.storage.scratch import scratch_scope
from swapflow.storage.warehouse import Warehouse

# A query retains the configuration it was started with.
STREAM_SETTINGS = {
    # The slowest input stream determines the global watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Use RocksDB because state can outgrow the heap while processing a backlog after downtime.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


def start_foreach_batch(
    df: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID, then clean up its scratch directories.

    After a failure Spark replays the last batch with the same ID, so `write_batch` must be
    idempotent.
    """
    writer = df.writeStream.foreachBatch(scratch_scope()(write_batch))
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_duration(every))
    with temporary_settings(warehouse.spark, STREAM_SETTINGS):
        return writer.option(
            "checkpointLocation", warehouse.path("checkpoints", name)
        ).start()


def read_batch_watermark(warehouse: Warehouse, name: str, batch_id: int) -> datetime:
    """Return a micro-batch's watermark. The next batch drops rows at or before it as late data.

    The watermark is read from the second line of the batch's entry in the checkpoint offset log.
    Progress reports also include it, but do not survive a restart.
    """
    if batch_id < 0:
        return EPOCH
    offset_path = warehouse.path("checkpoints", name, "offsets", str(batch_id))
    metadata = json.loads(files.read_text(warehouse.spark, offset_path).splitlines()[1])
    return EPOCH + metadata["batchWatermarkMs"] * MILLISECOND


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
