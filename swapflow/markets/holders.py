"""Daily holder counts and top-holder concentration per token."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    lead,
    lit,
    row_number,
    shiftright,
    unix_date,
    when,
    zeroifnull,
)

from swapflow.functions.amounts import (
    has_direction,
    is_buy,
    is_sell,
    abs_decimal,
    safe_divide,
    total,
)
from swapflow.functions.times import block_date
from swapflow.plans.records import distinct_trades
from swapflow.storage.scratch import materialize

TOP_HOLDERS = 10


def daily_holders(trades: DataFrame) -> DataFrame:
    """Compute end-of-day holder metrics for each coin and date on which it trades.

    A holder is a wallet whose cumulative buys exceed its cumulative sells. Only balance changes are
    processed, which avoids generating a row per date for inactive wallets.
    """
    intervals = materialize(_balance_intervals(trades))
    is_holder = col("balance") > 0
    was_holder = col("balance_before") > 0
    running_window = Window.partitionBy("coin").orderBy("day")
    daily_stats = (
        intervals.groupBy("coin", "day")
        .agg(
            count_if(is_holder & ~was_holder).alias("entered"),
            count_if(was_holder & ~is_holder).alias("exited"),
            (
                total("balance", where=is_holder)
                - total("balance_before", where=was_holder)
            ).alias("growth"),
        )
        .withColumn(
            "holders", F.sum(col("entered") - col("exited")).over(running_window)
        )
        .withColumn("held_tokens", F.sum("growth").over(running_window))
    )
    return daily_stats.join(
        _sum_top_holder_balances(intervals), ["coin", "day"], "left"
    ).select(
        "coin",
        date_from_unix_date("day").alias("block_date_utc"),
        "holders",
        "entered",
        "exited",
        "held_tokens",
        safe_divide("held_by_largest", "held_tokens").alias("top10_share"),
    )


def _balance_intervals(trades: DataFrame) -> DataFrame:
    """Return balances per wallet and coin, valid over [`day`, `until`); the last is open-ended."""
    valid_trades = trades.where(has_direction() & col("coin_amount").isNotNull())
    deduped_trades = distinct_trades(
        valid_trades, "coin", "signing_wallet", "block_time", "direction", "coin_amount"
    )
    tokens = abs_decimal("coin_amount")
    wallet_window = Window.partitionBy("coin", "signing_wallet").orderBy("day")
    balance = F.sum("change").over(wallet_window)
    return (
        deduped_trades.groupBy(
            "coin", "signing_wallet", unix_date(block_date()).alias("day")
        )
        .agg(
            (total(tokens, where=is_buy()) - total(tokens, where=is_sell())).alias(
                "change"
            )
        )
        .select(
            "coin",
            "day",
            lead("day").over(wallet_window).alias("until"),
            balance.alias("balance"),
            (balance - col("change")).alias("balance_before"),
        )
    )


def _sum_top_holder_balances(intervals: DataFrame) -> DataFrame:
    """Sum the top holders' balances per coin and day using a segment tree.

    Days are the leaves of a binary tree in which node n has children 2n and 2n + 1. Each balance's
    validity interval is decomposed into a few covering nodes. Each node keeps its top balances, and
    each day selects the top balances along its path to the root.
    """
    min_day, max_day = intervals.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    height = (max_day - min_day + 1).bit_length()

    def to_leaf_index(day: Column) -> Column:
        return day - min_day + 2**height

    start = to_leaf_index(col("day"))
    end = to_leaf_index(coalesce("until", lit(max_day + 1)))
    node_exprs = []
    for level in range(height):
        low = shiftright(start + 2**level - 1, level)
        high = shiftright(end, level)
        node_exprs += [when((low < high) & (low % 2 == 1), low)]
        node_exprs += [when((low < high) & (high % 2 == 1), high - 1)]
    covering_node = explode(array_compact(array(*node_exprs))).alias("node")
    top_by_node = _top_balances(
        intervals.where("balance > 0").select("coin", "balance", covering_node), "node"
    )

    path_node = explode(array(*[shiftright(start, level) for level in range(height)]))
    day_nodes = intervals.select("coin", "day").distinct().withColumn("node", path_node)
    top_by_day = _top_balances(day_nodes.join(top_by_node, ["coin", "node"]), "day")
    return top_by_day.groupBy("coin", "day").agg(
        F.sum("balance").alias("held_by_largest")
    )


def _top_balances(balances: DataFrame, partition_col: str) -> DataFrame:
    """Keep the `TOP_HOLDERS` largest balances per coin and `partition_col`.

    Spark also applies this limit before the shuffle, so popular coins do not become hot keys.
    """
    rank = row_number().over(
        Window.partitionBy("coin", partition_col).orderBy(desc("balance"))
    )
    return (
        balances.withColumn("rank", rank).where(col("rank") <= TOP_HOLDERS).drop("rank")
    )
