"""Helpers to verify that a job's input shards fit the session's advisory partition size."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from swapflow.operators import shards
from swapflow.session import temporary_settings

# Fits about 400 rows per partition, split evenly between trades and swaps.
_SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}
_MAX_TABLE_ROWS = 300


@contextmanager
def expecting_small_shards(spark: SparkSession) -> Iterator[None]:
    """Use small partitions and assert that the input is sharded within the per-task row limit."""
    original_arrange = shards.ShardLayout.arrange
    max_row_counts = []

    def arrange_and_count(layout: shards.ShardLayout, df: DataFrame) -> DataFrame:
        sharded_df = original_arrange(layout, df)
        partition_counts = sharded_df.groupBy(spark_partition_id()).count()
        max_row_counts.append(
            max((count for _, count in partition_counts.collect()), default=0)
        )
        return sharded_df

    with (
        temporary_settings(spark, _SMALL_PARTITIONS),
        patch.object(shards, "MIN_SHARD_ROWS", 10),
        patch.object(shards.ShardLayout, "arrange", arrange_and_count),
    ):
        yield
    assert (
        0 < max(max_row_counts) <= _MAX_TABLE_ROWS
    ), f"rows in the fullest tasks: {max_row_counts}"
