"""Per-wallet trading patterns: sessions, wash trading and sniping."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from swapflow.functions.amounts import (
    has_direction,
    is_buy,
    is_sell,
    abs_decimal,
    safe_divide,
    total,
    within_one_percent,
)
from swapflow.functions.times import MINUTE, SECOND
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import MAX, KeyedOrdering
from swapflow.plans.first_trades import FIRST_TIME
from swapflow.plans.records import distinct_trades, is_complete_trade, project_trades


def sessionize(trades: DataFrame, session_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each wallet's trades into sessions, split by inactivity longer than `session_gap`."""
    ordering = KeyedOrdering(["signing_wallet"], ["block_time"])
    is_same_session = col("block_time") - col("previous.block_time") <= lit(session_gap)
    session_start = when(is_same_session, None).otherwise(col("block_time"))

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        with_starts = ordering.with_previous(df, "block_time").withColumn(
            "opening", session_start
        )
        return (
            ordering.with_running(with_starts, MAX, "opening")
            .groupBy("signing_wallet", col("opening_through").alias("session_start"))
            .agg(
                F.max("block_time").alias("session_end"),
                count("*").alias("trades"),
                count_distinct("coin").alias("coins"),
                total(abs_decimal("lamports")).alias("lamports"),
            )
        )

    projected = project_trades(
        trades, "signing_wallet", "block_time", "coin", "lamports"
    )
    return ordering.over_distinct(projected, aggregate_sessions)


def detect_wash_trading(
    trades: DataFrame, max_hold_time: timedelta = MINUTE
) -> DataFrame:
    """Compute the round-trip volume per coin.

    A round trip is a buy whose amount is sold, to within 1%, by the same wallet's next trade in the
    coin, in a later block and at most `max_hold_time` later. Same-block reversals are sandwiches or
    arbitrage, not wash trading.
    """
    order_columns = [
        "slot",
        "tx_idx",
        "direction",
        "block_time",
        "coin_amount",
        "lamports",
    ]
    ordering = KeyedOrdering(["signing_wallet", "coin"], order_columns)
    trades_with_previous = ordering.over_distinct(
        project_trades(
            trades.where(is_complete_trade()), *ordering.keys, *order_columns
        ),
        lambda df: ordering.with_previous(df, *order_columns),
    )
    buy_amount = abs_decimal("previous.coin_amount")
    buy_time = col("previous.block_time")
    closes_round_trip = (
        is_buy("previous.direction")
        & is_sell()
        & (col("slot") > col("previous.slot"))
        & col("block_time").between(buy_time, buy_time + lit(max_hold_time))
        & (buy_amount > 0)
        & within_one_percent(abs_decimal("coin_amount"), of=buy_amount)
    )
    lamports = abs_decimal("lamports")
    return (
        trades_with_previous.withColumn(
            "washer", when(closes_round_trip, col("signing_wallet"))
        )
        .groupBy("coin")
        .agg(
            count("washer").alias("round_trips"),
            count_distinct("washer").alias("wallets"),
            total(
                lamports + abs_decimal("previous.lamports"), where=isnotnull("washer")
            ).alias("wash_lamports"),
            total(lamports).alias("total_lamports"),
        )
        .where(col("round_trips") > 0)
        .withColumn("wash_share", safe_divide("wash_lamports", "total_lamports"))
    )


def detect_snipers(
    trades: DataFrame,
    launches: DataFrame,
    snipe_within: timedelta = 5 * SECOND,
    flip_within: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find wallets that buy new coins at launch, and count the coins they sell soon afterwards.

    Both periods are measured from the launch. Later trades are filtered out before any shuffle.
    """
    launch_time = col(FIRST_TIME)
    deadline = launch_time + when(is_buy(), lit(snipe_within)).otherwise(
        lit(flip_within)
    )
    early_trades = (
        Dimension(launches.select("coin", FIRST_TIME), "coin")
        .attach_to(trades.where(has_direction()), "inner")
        .where(col("block_time").between(launch_time, deadline))
    )
    first_snipe_time = F.min(when(is_buy(), col("block_time")))
    last_sell_time = F.max(when(is_sell(), col("block_time")))
    return (
        distinct_trades(
            early_trades,
            "signing_wallet",
            "coin",
            "block_time",
            "direction",
            "lamports",
        )
        .groupBy("signing_wallet", "coin")
        .agg(
            count_if(is_buy()).alias("snipes"),
            total(abs_decimal("lamports"), where=is_buy()).alias("lamports"),
            (last_sell_time > first_snipe_time).alias("flipped"),
        )
        .where(col("snipes") > 0)
        .groupBy("signing_wallet")
        .agg(
            F.sum("snipes").alias("snipes"),
            count("*").alias("coins"),
            F.sum("lamports").alias("lamports"),
            count_if("flipped").alias("coins_flipped"),
        )
    )
