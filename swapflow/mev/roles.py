"""Volume and fees by MEV role (attacker, victim or other), from the output of `flag_sandwiches`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from swapflow.functions.amounts import (
    to_sol,
    abs_decimal,
    safe_divide,
    total,
    usdt_value,
)
from swapflow.functions.times import date_of
from swapflow.operators.ranking import build_distribution, percentile
from swapflow.plans.prices import with_sol_price


def _role(leg_flag: Column, victim_flag: Column) -> Column:
    role = (
        when(leg_flag == 1, "attacker")
        .when(victim_flag == 1, "victim")
        .otherwise("other")
    )
    return role.alias("mev_role")


def daily_rollup(flagged_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate trades by day and role, with subtotals and a grand total labelled `all`.

    Trades are pre-aggregated by wallet, so the cube expands wallet rows rather than trade rows.
    """
    wallet_totals = (
        with_sol_price(flagged_df, prices)
        .groupBy(
            date_of("block_time").cast("string").alias("day_label"),
            _role(col("mev_transactio_flg"), col("mev_victim_flg")),
            "signing_wallet",
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(F.abs(to_sol("lamports"))).alias("sol_volume"),
            F.sum(usdt_value()).alias("usdt_volume"),
            count_if(col("sol_price").isNull()).alias("unpriced"),
        )
    )
    return (
        wallet_totals.cube("day_label", "mev_role")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("signing_wallet").alias("wallets"),
            total("sol_volume").alias("sol_volume"),
            total("usdt_volume").alias("usdt_volume"),
            F.sum("unpriced").alias("unpriced"),
        )
        .fillna("all", ["day_label", "mev_role"])
    )


def fees_by_role(flagged_df: DataFrame) -> DataFrame:
    """Aggregate fees and gas usage by day and role, with exact fee percentiles.

    The fee is repeated on every trade in a transaction, so it is counted once per transaction. The
    role is attacker if any trade is a sandwich leg, otherwise victim if any trade is a victim.
    """
    used_gas = F.max(abs_decimal("consumed_gas"))
    gas_limit = F.max(abs_decimal("provided_gas_limit"))
    transactions = (
        flagged_df.groupBy("signature")
        .agg(
            date_of(F.min("block_time")).alias("block_date_utc"),
            _role(F.max("mev_transactio_flg"), F.max("mev_victim_flg")),
            F.max(abs_decimal("fee")).alias("fee"),
            safe_divide(used_gas, gas_limit).alias("gas_share"),
        )
        .where(col("fee").isNotNull())
    )
    group_keys = ["block_date_utc", "mev_role"]
    fee_distribution = build_distribution(
        transactions,
        group_keys,
        "fee",
        F.sum("gas_share").alias("gas_shares"),
        count("gas_share").alias("with_gas"),
    )
    return fee_distribution.groupBy(*group_keys).agg(
        F.sum("rows").alias("transactions"),
        F.sum(col("fee") * col("rows")).alias("total_fee"),
        percentile("fee", 50).alias("p50_fee"),
        percentile("fee", 90).alias("p90_fee"),
        safe_divide(F.sum("gas_shares"), F.sum("with_gas")).alias("mean_gas_share"),
    )
