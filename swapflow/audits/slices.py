"""Audits of how raw rows are distributed across five-minute slices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from swapflow.functions.amounts import abs_decimal, total
from swapflow.functions.times import (
    DAY,
    RUN_DELAY,
    SECOND,
    SLICE,
    block_date,
    floor_time,
    day_interval_starts,
)
from swapflow.plans.records import distinct_trades, record_key


def slice_sizes(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return run time and input sizes per slice, including empty slices, for dates with data."""
    slice_start = floor_time("block_time", SLICE).alias("slice_start")
    all_slices = (
        trades.select(block_date())
        .union(swaps.select(block_date()))
        .distinct()
        .select(
            explode(day_interval_starts("block_date_utc", SLICE)).alias("slice_start")
        )
    )
    return (
        trades.groupBy("block_time", *record_key(trades.schema))
        .agg(count("*").alias("copies"))
        .select(slice_start, "copies")
        .unionByName(
            swaps.select(slice_start, lit(1).alias("swap")), allowMissingColumns=True
        )
        .unionByName(all_slices, allowMissingColumns=True)
        .groupBy("slice_start")
        .agg(
            (col("slice_start") + lit(SLICE)).alias("slice_end"),
            (col("slice_start") + lit(RUN_DELAY)).alias("run_at"),
            total("copies").alias("trade_rows"),
            count("swap").alias("swap_rows"),
            count("copies").alias("trades"),
        )
    )


def boundary_trades(trades: DataFrame) -> DataFrame:
    """Aggregate the trades in the first second of each five-minute slice.

    A job with both slice bounds inclusive would write these trades twice. For `at_midnight`
    boundaries, the earlier of the two runs would also have no price for them.
    """
    boundary = floor_time("block_time", SLICE)
    on_boundary = trades.where(floor_time("block_time", SECOND) == boundary)
    return (
        distinct_trades(on_boundary, "block_time", "signing_wallet", "lamports")
        .groupBy(boundary.alias("boundary"))
        .agg(
            count("*").alias("trades"),
            count_distinct("signing_wallet").alias("wallets"),
            total(abs_decimal("lamports")).alias("lamports"),
        )
        .withColumn("at_midnight", col("boundary") == floor_time("boundary", DAY))
    )
