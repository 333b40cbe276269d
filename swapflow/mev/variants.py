"""MEV patterns missed by the basic sandwich rule (three adjacent trades by two wallets)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from swapflow.functions.amounts import (
    BUY,
    SELL,
    is_buy,
    is_sell,
    abs_decimal,
    total,
    within_one_percent,
)
from swapflow.operators.ordered import CHUNK, SUM, KeyedOrdering
from swapflow.operators.skew import find_hot_keys
from swapflow.plans.matching import match_trades
from swapflow.plans.records import distinct_trades, is_complete_trade
from swapflow.plans.sandwiches import block_segment, is_enclosed
from swapflow.storage.scratch import materialize

_BLOCK_KEYS = ["market_id", "slot"]
_SIDES = ["buys", "sells"]


def detect_wide_sandwiches(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Detect sandwiches with any number of victims and other transactions between the legs.

    The legs are a wallet's consecutive transactions in a pool and block. Since the wallet has no
    trades in between, the victim count is the difference of two running counts. This avoids
    joining the legs to the trades between them.
    """
    running_counts = KeyedOrdering(_BLOCK_KEYS, ["tx_idx"]).with_running(
        _aggregate_block_positions(trades, swaps), SUM, *_SIDES
    )
    leg_pairs = KeyedOrdering(
        [*_BLOCK_KEYS, "signing_wallet"], ["tx_idx"]
    ).with_previous(running_counts, "tx_idx", *_SIDES, "buys_through", "sells_through")

    def build_candidate(mev_type: str, front_side: str, back_side: str) -> Column:
        count_before_back = col(f"{front_side}_through") - col(f"{front_side}_here")
        return struct(
            lit(mev_type).alias("mev_type"),
            ((col(f"previous.{front_side}") == 1) & (col(back_side) == 1)).alias(
                "reversed"
            ),
            (count_before_back - col(f"previous.{front_side}_through")).alias(
                "victims"
            ),
        )

    candidates = build_candidate(BUY, "buys", "sells"), build_candidate(
        SELL, "sells", "buys"
    )
    return (
        leg_pairs.where(col("previous").isNotNull())
        .select("*", inline(array(*candidates)))
        .where(col("reversed") & (col("victims") > 0))
        .select(
            *_BLOCK_KEYS,
            col("previous.tx_idx").alias("front_tx_idx"),
            col("signing_wallet").alias("attacker"),
            "mev_type",
            col("tx_idx").alias("back_tx_idx"),
            "victims",
            (col("previous.tx_idx") + 2 == col("tx_idx")).alias("adjacent"),
        )
    )


def _aggregate_block_positions(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return `buys` and `sells` flags per pool, block, transaction index and wallet.

    `buys_here` and `sells_here` count the wallets on each side at that index. Blocks normally stay
    in one partition, which takes a single shuffle. If any slot is a hot key, blocks are chunked.
    """
    matched_df = match_trades(trades, swaps).where(col("market_id").isNotNull())
    flags = F.max(is_buy().cast("int")).alias("buys"), F.max(
        is_sell().cast("int")
    ).alias("sells")
    tx_window = Window.partitionBy(*_BLOCK_KEYS, "tx_idx")

    def aggregate_by_wallet(df: DataFrame) -> DataFrame:
        agg_df = df.groupBy(*_BLOCK_KEYS, "tx_idx", "signing_wallet").agg(*flags)
        return agg_df.withColumns(
            {f"{side}_here": F.sum(side).over(tx_window) for side in _SIDES}
        )

    if find_hot_keys(trades, ["slot"]) is None:
        return aggregate_by_wallet(matched_df.repartition(*_BLOCK_KEYS))
    return materialize(aggregate_by_wallet(matched_df)).withColumn(
        CHUNK, block_segment()
    )


def is_split_wallet_victim() -> Column:
    """Check whether two other wallets front-run and back-run a trade with equal token amounts.

    Applies to the output of `with_neighbours`.
    """
    front, victim, back = (
        col(f"{prefix}signing_wallet") for prefix in ("front_", "", "back_")
    )
    has_distinct_wallets = (front != victim) & (victim != back) & (front != back)
    front_amount = abs_decimal("front_coin_amount")
    amounts_match = (front_amount > 0) & (
        front_amount == abs_decimal("back_coin_amount")
    )
    return is_enclosed() & has_distinct_wallets & amounts_match


def find_split_wallet_pairs(neighbours_df: DataFrame) -> DataFrame:
    """Aggregate split-wallet sandwiches by wallet pair, from the output of `with_neighbours`."""
    pair_cols = [
        col(f"{leg}_signing_wallet").alias(f"{leg}_wallet") for leg in ("front", "back")
    ]
    return (
        neighbours_df.where(is_split_wallet_victim())
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("sandwiches"),
            count_distinct("market_id").alias("markets"),
            count_distinct("signing_wallet").alias("victims"),
            F.min("block_time").alias("first_seen"),
            F.max("block_time").alias("last_seen"),
        )
    )


def detect_atomic_arbitrages(trades: DataFrame) -> DataFrame:
    """Detect transactions that buy and sell the same token amount (within 1%), with profits."""
    tokens = abs_decimal("coin_amount")
    lamports = abs_decimal("lamports")
    gross_profit = total(lamports, where=is_sell()) - total(lamports, where=is_buy())
    fee = coalesce(F.max(abs_decimal("fee")), lit(0))
    bought = col("tokens_bought")
    sold = col("tokens_sold")
    group_keys = ["signature", "signing_wallet", "coin"]
    value_cols = ["block_time", "direction", "coin_amount", "lamports", "fee"]
    return (
        distinct_trades(trades.where(is_complete_trade()), *group_keys, *value_cols)
        .groupBy(*group_keys)
        .agg(
            F.min("block_time").alias("block_time"),
            count("*").alias("legs"),
            total(tokens, where=is_buy()).alias("tokens_bought"),
            total(tokens, where=is_sell()).alias("tokens_sold"),
            gross_profit.alias("gross_lamports"),
            (gross_profit - fee).alias("net_lamports"),
        )
        .where((sold > 0) & within_one_percent(sold, of=bought))
    )
