"""Attacker profits and victim losses from sandwich attacks.

All functions take the output of `swapflow.plans.sandwiches.sandwiches`. A leg shared by two
sandwiches is counted in full in both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    forall,
    lit,
    when,
)

from swapflow.functions.amounts import to_sol, is_buy, abs_decimal, total
from swapflow.operators.ranking import with_cumulative_counts
from swapflow.plans.prices import with_sol_price
from swapflow.plans.sandwiches import SANDWICH_KEY
from swapflow.storage.scratch import materialize

POOL_FEE = 0.0025


def _sell_buy_delta(amount_col: str) -> Column:
    """Return the attacker's sell-leg amount minus the buy-leg amount."""
    front = abs_decimal(f"front_{amount_col}")
    back = abs_decimal(f"back_{amount_col}")
    return when(is_buy("mev_type"), back - front).otherwise(front - back)


def _total_leg_fees() -> Column:
    front, back = (
        coalesce(abs_decimal(fee), lit(0)) for fee in ("front_fee", "back_fee")
    )
    return front + back


def compute_profits(sandwiches: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute sandwich profits before and after transaction fees. Residual tokens are not valued."""
    profits = sandwiches.select(
        *SANDWICH_KEY,
        "attacker",
        "mev_type",
        _sell_buy_delta("lamports").alias("gross_lamports"),
        (-_sell_buy_delta("coin_amount")).alias("tokens_left"),
        _total_leg_fees().alias("fee_lamports"),
    ).withColumn("net_lamports", col("gross_lamports") - col("fee_lamports"))
    net_usdt = to_sol("net_lamports") * col("sol_price")
    return with_sol_price(profits, prices).select(
        *profits.columns, net_usdt.alias("net_usdt")
    )


def compute_victim_losses(
    sandwiches: DataFrame, pool_fee: float = POOL_FEE
) -> DataFrame:
    """Compare each victim's actual output with the expected output before the front-run.

    Assumes constant-product pools that charge `pool_fee` on the input amount.
    """

    def select_by_direction(buy_value: Column, sell_value: Column) -> Column:
        return when(is_buy("mev_type"), buy_value).otherwise(sell_value).cast("double")

    lamports = abs_decimal("lamports")
    tokens = abs_decimal("coin_amount")
    native_reserve = col("front_native_before")
    token_reserve = col("front_token_before")
    swap_cols = {
        "paid": select_by_direction(lamports, tokens),
        "got": select_by_direction(tokens, lamports),
        "reserve_in": select_by_direction(native_reserve, token_reserve),
        "reserve_out": select_by_direction(token_reserve, native_reserve),
    }
    has_positive_amounts = forall(array(*swap_cols), lambda amount: amount > 0)
    net_input = col("paid") * (1 - pool_fee)
    fair_output = col("reserve_out") * net_input / (col("reserve_in") + net_input)
    notional_lamports = select_by_direction(col("paid"), col("fair_output"))
    return (
        sandwiches.withColumns(swap_cols)
        .withColumn("fair_output", when(has_positive_amounts, fair_output))
        .withColumn("loss_share", 1 - col("got") / col("fair_output"))
        .withColumn("loss_sol", col("loss_share") * to_sol(notional_lamports))
        .select(
            *SANDWICH_KEY, "victim", "mev_type", "fair_output", "loss_share", "loss_sol"
        )
    )


def rank_attackers(sandwiches: DataFrame) -> DataFrame:
    """Rank attackers by net profit, with activity counts and active period. Ties share a rank."""
    net_profit = _sell_buy_delta("lamports") - _total_leg_fees()
    attackers = materialize(
        sandwiches.groupBy("attacker").agg(
            count("*").alias("sandwiches"),
            count_distinct("victim").alias("victims"),
            count_distinct("market_id").alias("markets"),
            F.min("block_time").alias("first_seen"),
            F.max("block_time").alias("last_seen"),
            total(net_profit).alias("net_lamports"),
            count_if(net_profit > 0).alias("wins"),
        )
    )
    profit_counts = attackers.groupBy("net_lamports").agg(count("*").alias("rows"))
    ranks = with_cumulative_counts(profit_counts, [], [desc("net_lamports")]).select(
        "net_lamports", (col("rows_through") - col("rows") + 1).alias("profit_rank")
    )
    return attackers.join(ranks, "net_lamports").select(
        *attackers.columns, "profit_rank"
    )
