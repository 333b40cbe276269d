"""Time-based sharding that reuses one shuffle from raw input to date-partitioned output.

Duplicates, rows that join to each other and the trades of a sandwich share a `block_time`, which
also determines the output partition. Counting rows by that column is enough to split the inputs
into evenly sized shards. Each shard covers one date or a few adjacent dates, and a timestamp is
never split across shards. Any aggregation, join or window with `SHARD` among its keys then runs
without another shuffle.

A task buffers its shard once for each of those steps, and adaptive query execution never splits
partitions assigned by ID. Shards are therefore sized to the session's advisory partition size, so
a larger input produces more shards rather than larger ones.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, unix_date, xxhash64

from swapflow.functions.times import date_of
from swapflow.operators.skew import SMALL_GROUP_ROWS
from swapflow.session import get_setting_bytes

SHARD = "shard"
SHARD_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Row limits across all inputs combined. The largest shard yields an enriched file of about 130 MB.
MIN_SHARD_ROWS = 10_000
MAX_SHARD_ROWS = 1_000_000

# Estimated in-memory bytes per value. Strings use the mean of a signature, two addresses and a side.
_FIXED_BYTES = 8
_TEXT_BYTES = 56


@dataclass(frozen=True)
class ShardLayout:
    """A partitioning of the rows matching `covers` into `shards` partitions by `shard_number`.

    A timestamp cannot be split, so a hot timestamp would overload its shard. Dates that contain one
    use an unsharded layout, where each step shuffles by its own finer-grained keys. Spark then
    combines duplicates before the shuffle and splits skewed joins after it.
    """

    covers: Column
    shard_number: Column
    shards: int | None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Filter `df` by `covers`, add `SHARD`, and repartition by it if the layout is sharded."""
        sharded_df = df.where(self.covers).withColumn(SHARD, self.shard_number)
        return (
            sharded_df.repartitionById(self.shards, SHARD)
            if self.shards
            else sharded_df
        )


def plan_time_layouts(*tables: DataFrame) -> list[ShardLayout]:
    """Return a sharded layout for regular dates, plus an unsharded one if any dates are skewed.

    Reads only `block_time` and collects one row per date to the driver.
    """
    date_stats = sorted(
        reduce(DataFrame.union, [table.select("block_time") for table in tables])
        .groupBy("block_time")
        .count()
        .groupBy(_day_number().alias("day"))
        .agg(F.sum("count").alias("rows"), F.max("count").alias("busiest_instant"))
        .collect()
    )
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    max_rows = min(map(_max_rows_per_shard, tables))
    skew_threshold = max(
        SMALL_GROUP_ROWS, _target_rows_per_shard(date_stats, num_cores, max_rows) / 4
    )
    regular_stats = [
        stats for stats in date_stats if stats.busiest_instant <= skew_threshold
    ]
    skewed_days = [
        stats.day for stats in date_stats if stats.busiest_instant > skew_threshold
    ]
    rows_per_shard = _target_rows_per_shard(regular_stats, num_cores, max_rows)
    if not skewed_days:
        return [_build_sharded_layout(lit(True), regular_stats, rows_per_shard)]
    is_skewed = _day_number().isin(skewed_days)
    return [
        _build_sharded_layout(~is_skewed, regular_stats, rows_per_shard),
        ShardLayout(is_skewed, lit(0), shards=None),
    ]


def _day_number() -> Column:
    return coalesce(unix_date(date_of("block_time")), lit(0))


def _max_rows_per_shard(table: DataFrame) -> int:
    """Estimate how many rows fit in a shard, based on the schema of `table`."""
    row_bytes = sum(
        _TEXT_BYTES if dtype == "string" else _FIXED_BYTES for _, dtype in table.dtypes
    )
    max_rows = get_setting_bytes(table.sparkSession, SHARD_SIZE_SETTING) // row_bytes
    return min(MAX_SHARD_ROWS, max(1, max_rows))


def _target_rows_per_shard(date_stats: list[Row], num_cores: int, max_rows: int) -> int:
    """Return a shard size that gives every core the same number of shards.

    The size is capped at `max_rows`, but is never less than `MIN_SHARD_ROWS`.
    """
    total_rows = sum(stats.rows for stats in date_stats)
    num_waves = max(1, math.ceil(total_rows / (num_cores * max_rows)))
    return max(MIN_SHARD_ROWS, math.ceil(total_rows / (num_cores * num_waves)))


def _build_sharded_layout(
    predicate: Column, date_stats: list[Row], rows_per_shard: int
) -> ShardLayout:
    """Build a layout that splits rows into equal ranges, ordered by date, then timestamp hash."""
    if not date_stats:
        return ShardLayout(predicate, lit(0), shards=1)
    *offsets, total_rows = accumulate((stats.rows for stats in date_stats), initial=0)
    map_entries = (
        f"{stats.day}, array({offset}L, {stats.rows}L)"
        for stats, offset in zip(date_stats, offsets)
    )
    row_range = expr(f"map({', '.join(map_entries)})")[_day_number()]
    position = row_range[0] + pmod(xxhash64("block_time"), row_range[1])

    shard_id = coalesce((position / rows_per_shard).cast("int"), lit(0))
    # Use at least two shards, because Spark reshuffles a single partition for a join or window.
    return ShardLayout(
        predicate, shard_id, shards=max(2, math.ceil(total_rows / rows_per_shard))
    )
