"""Streaming readers. A feed is a folder where a loader writes Parquet files for one raw table.

The trade and swap feeds drive the watermark: a slice closes once both have delivered a row ingested
after the slice's scheduled run time. An idle loader advances the watermark by writing a heartbeat,
which is a row with only `ingested_at` set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swapflow.functions.times import to_naive_utc, timestamp_literal


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed, oldest file first. `files_per_batch` rate-limits catch-up after downtime."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def heartbeat(spark: SparkSession, schema: StructType, as_of: datetime) -> DataFrame:
    """Build a row marking a trade or swap feed as complete for rows ingested before `as_of`."""
    ingested_at = timestamp_literal(to_naive_utc(as_of)).alias("ingested_at")
    return spark.range(1, numPartitions=1).select(ingested_at).to(schema)
