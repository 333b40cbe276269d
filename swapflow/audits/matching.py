"""Audit of join cardinality between the raw trades and swaps tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from swapflow.functions.columns import digest
from swapflow.functions.times import block_date
from swapflow.operators.copies import deduplicate
from swapflow.operators.shards import SHARD, plan_time_layouts
from swapflow.plans.matching import MATCH_KEYS, POOL_COLUMNS
from swapflow.plans.records import orient_swaps
from swapflow.sources.schemas import TRADE_COLUMNS


def count_match_types(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Count the trades and swaps per date that match one-to-one, fan out or are unmatched.

    Works from counts per join key, so the fanned-out rows are never materialized.
    """
    trade_count = col("trades")
    swap_count = col("swaps")
    match_type = (
        when(swap_count == 0, "trade_only")
        .when(col("direction").isNull(), "swap_unusable")
        .when(trade_count == 0, "swap_only")
        .when((trade_count == 1) & (swap_count == 1), "one_to_one")
        .otherwise("fan_out")
    )
    return (
        _counts_per_key(trades, swaps)
        .groupBy(block_date(), match_type.alias("kind"))
        .agg(
            F.sum(trade_count).alias("trades"),
            F.sum(swap_count).alias("swaps"),
            F.sum(trade_count * greatest(swap_count, lit(1))).alias("joined_rows"),
        )
    )


def _counts_per_key(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Count distinct `trades` and `swaps` per join key, in separate rows if direction is null."""
    records = (
        trades.select(*MATCH_KEYS, lit(True), digest(*TRADE_COLUMNS))
        .union(
            orient_swaps(swaps).select(*MATCH_KEYS, lit(False), digest(*POOL_COLUMNS))
        )
        .toDF(*MATCH_KEYS, "is_trade", "content")
    )
    is_trade = col("is_trade")
    layout_counts = [
        deduplicate(layout.arrange(records), SHARD)
        .groupBy(*MATCH_KEYS, SHARD, is_trade & col("direction").isNull())
        .agg(count_if(is_trade).alias("trades"), count_if(~is_trade).alias("swaps"))
        for layout in plan_time_layouts(trades, swaps)
    ]
    return reduce(DataFrame.union, layout_counts)
