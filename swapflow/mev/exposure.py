"""Sandwich attack exposure by pool, wallet, token age and trade size.

`attributed_df` is the output of `with_attacker` and `flagged_df` that of `flag_sandwiches`. Each
report scans its input once, counting victims and all other trades in the same aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from swapflow.functions.amounts import (
    digit_count,
    is_buy,
    abs_decimal,
    safe_divide,
    total,
)
from swapflow.functions.times import DAY, HOUR, MINUTE
from swapflow.operators.shards import plan_time_layouts
from swapflow.plans.first_trades import FIRST_TIME, traded_coins
from swapflow.plans.matching import match_trades
from swapflow.plans.sandwiches import flag_sandwiches

# Exclusive upper bound of each age band. An age is assigned to the first band that matches.
AGE_BANDS = {"minute": MINUTE, "hour": HOUR, "day": DAY, "week": 7 * DAY}


def _aggregate_by_attacker(
    attributed_df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by `key` and attacker. Non-victim trades have a null attacker and zero `hits`."""
    return attributed_df.groupBy(key, "attacker").agg(
        count("*").alias("rows"), count("attacker").alias("hits"), *agg_exprs
    )


def _top_attacker() -> Column:
    """Return an aggregate that selects the attacker with the most hits.

    Applies to the output of `_aggregate_by_attacker`. Ties go to the smallest wallet address.
    """
    sort_key = struct((-col("hits")).alias("fewer_hits"), "attacker")
    return F.min(when(col("hits") > 0, sort_key))["attacker"].alias("top_attacker")


def _victim_counts() -> list[Column]:
    victims = F.sum("mev_victim_flg")
    return [
        victims.alias("victims"),
        safe_divide(victims, count("*")).alias("victim_rate"),
    ]


def exposure_by_market(attributed_df: DataFrame) -> DataFrame:
    """Compute how often each pool is sandwiched. A `concentration` of 1 means a single attacker."""
    buy_hits = count_if(col("attacker").isNotNull() & is_buy()).alias("buy_hits")
    return (
        _aggregate_by_attacker(
            attributed_df.where(col("market_id").isNotNull()), "market_id", buy_hits
        )
        .groupBy("market_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("hits").alias("sandwiches"),
            F.sum("buy_hits").alias("buy_sandwiches"),
            count("attacker").alias("attackers"),
            safe_divide(F.sum("hits"), F.sum("rows")).alias("victim_rate"),
            _top_attacker(),
            safe_divide(F.sum(F.pow("hits", 2)), F.pow(F.sum("hits"), 2)).alias(
                "concentration"
            ),
        )
    )


def exposure_by_victim(attributed_df: DataFrame) -> DataFrame:
    """Compute the attack count, affected volume and top attacker for each sandwiched wallet."""
    lamports = F.sum(abs_decimal("lamports")).alias("lamports")
    latest_time = F.max("block_time").alias("latest")
    is_victim = col("attacker").isNotNull()
    return (
        _aggregate_by_attacker(attributed_df, "signing_wallet", lamports, latest_time)
        .groupBy(col("signing_wallet").alias("victim"))
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("rows").alias("row_count"),
            safe_divide(F.sum("hits"), F.sum("rows")).alias("hit_share"),
            total("lamports", where=is_victim).alias("hit_lamports"),
            count("attacker").alias("attackers"),
            _top_attacker(),
            F.max(when(is_victim, col("latest"))).alias("last_hit"),
        )
        .where(col("hits") > 0)
    )


def exposure_by_token_age(
    trades: DataFrame, swaps: DataFrame, first_times: DataFrame
) -> DataFrame:
    """Compute sandwich rate and volume by time since the coin's first trade."""
    enriched_df = traded_coins(first_times, trades).attach_to(trades)
    flagged_df = match_trades(
        enriched_df, swaps, plan_time_layouts(trades, swaps), then=flag_sandwiches
    )

    first_time = col(FIRST_TIME)
    band = when(first_time.isNull() | (col("block_time") < first_time), "unknown")
    for name, upper_bound in AGE_BANDS.items():
        band = band.when(col("block_time") - first_time < lit(upper_bound), name)
    lamports = abs_decimal("lamports")
    return flagged_df.groupBy(band.otherwise("older").alias("age_band")).agg(
        count("*").alias("row_count"),
        count_distinct("coin").alias("coins"),
        *_victim_counts(),
        total(lamports).alias("lamports"),
        total(lamports, where=col("mev_victim_flg") == 1).alias("victim_lamports"),
    )


def exposure_by_trade_size(flagged_df: DataFrame) -> DataFrame:
    """Compute the victim rate by direction and order of magnitude of trade size and pool depth.

    Attacker legs are excluded because they cannot be victims.
    """
    is_eligible = (
        (col("mev_transactio_flg") == 0)
        & (col("lamports") != 0)
        & (col("native_before") > 0)
    )
    return (
        flagged_df.where(is_eligible)
        .groupBy(
            digit_count("lamports").alias("size_digits"),
            digit_count("native_before").alias("depth_digits"),
            "direction",
        )
        .agg(count("*").alias("row_count"), *_victim_counts())
    )
