"""Approximate wallet analytics using sketches built map-side."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from swapflow.functions.amounts import is_buy
from swapflow.functions.times import block_date
from swapflow.operators.similarity import find_similar_pairs
from swapflow.storage.warehouse import Warehouse

# 2**13 registers give a standard error of about 1.1%. Low cardinalities are nearly exact.
SKETCH_PRECISION = 13
# A frequent-items sketch's count error is at most this factor * total rows / items tracked.
_FREQUENCY_ERROR = 3.5
_MERGE_GROUPS = 256


def store_wallet_sketches(trades: DataFrame, warehouse: Warehouse) -> None:
    """Store a HyperLogLog sketch of wallets per coin and date, overwriting those partitions."""
    # Hash the wallet first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("signing_wallet"), SKETCH_PRECISION).alias(
        "sketch"
    )
    warehouse.wallet_sketches.replace_partitions(
        trades.groupBy("coin", block_date()).agg(sketch)
    )


def estimate_active_wallets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct wallets per coin and date, per coin, per date and overall from sketches."""
    # Indexed by `grouping_id`, whose bits mark the columns that are rolled up.
    grains = lit(["coin_day", "coin", "day", "all"])
    return (
        sketches.cube("coin", "block_date_utc")
        .agg(
            grains[grouping_id()].alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("wallets"),
        )
        .select("grain", "coin", "block_date_utc", "wallets")
    )


def find_heavy_hitter_wallets(trades: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all wallets with at least `min_share` of the raw rows, and none below half of that.

    Each task builds one fixed-size frequent-items sketch, avoiding a shuffle by wallet. Sketches
    are merged in two stages, with an error below `min_share / 4` regardless of row order.
    """
    max_tracked = lit(math.ceil(_FREQUENCY_ERROR / (min_share / 4)))
    top_k = lit(math.ceil(2 / min_share))
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group")
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        trades.select("signing_wallet", merge_group)
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", "signing_wallet", max_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        # Unlike a global aggregate, grouping by a literal leaves nothing to merge on empty input.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            inline(frequent_items).alias("signing_wallet", "estimated_rows"),
            "total_rows",
        )
        .where(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def find_similar_wallets(
    trades: DataFrame, threshold: float = 0.5, min_coins: int = 5
) -> DataFrame:
    """Find wallet pairs that bought similar sets of coins. May miss a few; no false positives."""
    wallet_coins = (
        trades.where(is_buy()).select("signing_wallet", "coin").toDF("member", "item")
    )
    pairs = find_similar_pairs(wallet_coins, threshold, min_coins)
    return pairs.toDF("wallet_a", "wallet_b", "shared_coins", "similarity")
