"""Fee income and impermanent loss for liquidity providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, struct

from swapflow.functions.amounts import all_positive, to_sol, safe_divide
from swapflow.functions.times import block_date
from swapflow.operators.shards import SHARD
from swapflow.plans.records import BALANCE_COLUMNS

_SWAP_ORDER_COLUMNS = ["block_time", "slot", "tx_idx", *BALANCE_COLUMNS]


def provider_returns(matched: DataFrame, fee_rate: float = 0.0025) -> DataFrame:
    """Compute liquidity provider returns per pool and date, relative to holding both coins.

    Assumes constant-product pools that charge `fee_rate` on swap volume. Each fee is normalized by
    the pool's size at the time of the swap, so deposits and withdrawals between swaps do not count
    as returns. `value_vs_hold` is the value ratio after the day's impermanent loss (1 is
    break-even), and `net_vs_hold` also includes fees.
    """
    swaps = (
        matched.where(all_positive(*BALANCE_COLUMNS))
        .select("market_id", *_SWAP_ORDER_COLUMNS, SHARD)
        .distinct()
    )
    fee = fee_rate * F.abs(col("native_after") - col("native_before"))
    first_swap = F.min(struct(*_SWAP_ORDER_COLUMNS))
    last_swap = F.max(struct(*_SWAP_ORDER_COLUMNS))
    open_price = safe_divide(first_swap["native_before"], first_swap["token_before"])
    price_ratio = col("price_ratio")
    return (
        swaps.groupBy("market_id", block_date())
        .agg(
            count("*").alias("steps"),
            to_sol(F.sum(fee)).alias("fee_sol"),
            F.sum(safe_divide(fee, "native_before") / 2).alias("fee_yield"),
            (
                safe_divide(last_swap["native_after"], last_swap["token_after"])
                / open_price
            ).alias("price_ratio"),
        )
        .withColumn("value_vs_hold", 2 * sqrt(price_ratio) / (1 + price_ratio))
        .withColumn("net_vs_hold", col("value_vs_hold") * (1 + col("fee_yield")))
    )
