"""Gas bid statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from swapflow.functions.amounts import abs_decimal
from swapflow.functions.times import HOUR, floor_time
from swapflow.operators.copies import deduplicate

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.001


def hourly_gas_bid_quantiles(trades: DataFrame) -> DataFrame:
    """Compute hourly gas bid counts and approximate quantiles, with rank error up to `RANK_ERROR`.

    Each transaction counts as one bid, regardless of how many trades it contains.
    """
    approx_quantiles = percentile_approx(
        col("bid").cast("double"), list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    bids = trades.select(
        "signature", "block_time", abs_decimal("provided_gas_fee").alias("bid")
    )
    return (
        deduplicate(bids.where(col("bid").isNotNull()))
        .groupBy(floor_time("block_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("bids"),
            *[approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
