"""Pool balances over time. `matched` arguments take the output of `match_trades`."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from swapflow.functions.amounts import (
    LAMPORTS_PER_SOL,
    all_positive,
    digit_count,
    to_exact_decimal,
    to_sol,
    pool_price,
    safe_divide,
    total,
)
from swapflow.functions.columns import max_row_aggregates
from swapflow.functions.times import HOUR, SLICE, block_date, date_of, floor_time
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import CHUNK, KeyedOrdering
from swapflow.operators.ranking import build_distribution, percentile
from swapflow.plans.records import BALANCE_COLUMNS, orient_swaps
from swapflow.storage.scratch import materialize


def find_balance_discontinuities(matched: DataFrame) -> DataFrame:
    """Summarize, per pool, swaps whose opening balances differ from the previous closing balances.

    A discontinuity indicates a missing swap or a liquidity deposit or withdrawal.
    """
    ordering = KeyedOrdering(["market_id"], ["slot", "tx_idx", *BALANCE_COLUMNS])
    lagged_swaps = ordering.over_distinct(
        materialize(matched.select(*ordering.keys, *ordering.order).dropna()),
        lambda df: ordering.with_previous(df, "native_after", "token_after"),
    )
    native_delta = to_exact_decimal("native_before") - to_exact_decimal(
        "previous.native_after"
    )
    is_break = (native_delta != 0) | (
        col("token_before") != col("previous.token_after")
    )
    return lagged_swaps.groupBy("market_id").agg(
        count("*").alias("steps"),
        count_if(is_break).alias("breaks"),
        total(native_delta, where=native_delta > 0).alias("lamports_added"),
        total(-native_delta, where=native_delta < 0).alias("lamports_removed"),
        F.min(when(is_break, col("slot"))).alias("first_break_slot"),
    )


def detect_liquidity_pulls(
    swaps: DataFrame, min_lamports: int = 10 * LAMPORTS_PER_SOL, drop_factor: int = 5
) -> DataFrame:
    """Detect when a pool holding at least `min_lamports` shrinks by `drop_factor` between swaps.

    Swaps are unordered within a second. To avoid false positives, the previous timestamp's minimum
    post-swap balance is compared with the current timestamp's maximum pre-swap balance.
    """
    is_valid = col("direction").isNotNull() & all_positive(
        "native_before", "native_after"
    )
    balances_by_time = (
        orient_swaps(swaps)
        .where(is_valid)
        .groupBy("market_id", "block_time")
        .agg(
            F.min("coin").alias("coin"),
            F.min("native_after").alias("left"),
            F.max("native_before").alias("found"),
        )
        .withColumn(CHUNK, floor_time("block_time", HOUR))
    )
    prev_balance = col("previous.left")
    balance = col("found")
    return (
        KeyedOrdering(["market_id"], ["block_time"])
        .with_previous(balances_by_time, "block_time", "left")
        .where(
            (prev_balance >= min_lamports)
            & (to_exact_decimal(balance) * drop_factor <= prev_balance)
        )
        .select(
            "market_id",
            "block_time",
            "coin",
            col("previous.block_time").alias("previous_time"),
            prev_balance.alias("lamports_before"),
            balance.alias("lamports_after"),
            (1 - safe_divide(balance, prev_balance)).alias("drop_share"),
        )
    )


def price_spreads(swaps: DataFrame, interval: timedelta = SLICE) -> DataFrame:
    """Compute the closing price spread for each coin and interval with multiple active pools.

    `spread` is the return before fees from buying at the lowest price and selling at the highest.
    Swaps are unordered within a second, so a pool's close is the highest price in its last second.
    """
    is_valid = col("direction").isNotNull() & all_positive(
        "native_after", "token_after"
    )
    quote = struct("price_sol", "market_id")
    low, high = F.min(quote), F.max(quote)
    return (
        orient_swaps(swaps)
        .where(is_valid)
        .select("*", pool_price())
        .groupBy(
            "coin", floor_time("block_time", interval).alias("slice_start"), "market_id"
        )
        .agg(*max_row_aggregates("block_time", "price_sol"))
        .groupBy("coin", "slice_start")
        .agg(
            count("*").alias("pools"),
            low["market_id"].alias("cheapest_market_id"),
            low["price_sol"].alias("low_price"),
            high["market_id"].alias("dearest_market_id"),
            high["price_sol"].alias("high_price"),
        )
        .where(col("pools") > 1)
        .withColumn("spread", safe_divide("high_price", "low_price") - 1)
    )


def daily_liquidity(
    matched: DataFrame, trades: DataFrame, prices: DataFrame
) -> DataFrame:
    """Snapshot each pool's balances, price and USDT liquidity at the end of every trading day.

    An inactive pool's last state is forward-filled and revalued at each day's closing SOL price.
    """
    calendar = Dimension(_trading_calendar(trades, prices), "day_no")
    day_numbers = Dimension(calendar.rows.drop("sol_price"), "block_date_utc")
    last_state = F.max(
        struct("block_time", "slot", "tx_idx", "native_after", "token_after")
    )
    closing_states = day_numbers.attach_to(
        matched.where(all_positive("native_after", "token_after"))
        .groupBy("market_id", block_date())
        .agg(last_state.alias("state"))
    )

    next_active_day = lead("day_no").over(
        Window.partitionBy("market_id").orderBy("day_no")
    )
    snapshots = closing_states.withColumn(
        "until", coalesce(next_active_day - 1, "days")
    ).select(
        "market_id",
        col("block_date_utc").alias("state_date"),
        "state.native_after",
        "state.token_after",
        explode(sequence("day_no", "until")).alias("day_no"),
    )
    return calendar.attach_to(snapshots).select(
        "market_id",
        "block_date_utc",
        "native_after",
        "token_after",
        date_diff("block_date_utc", "state_date").alias("idle_days"),
        pool_price(),
        (2 * to_sol("native_after") * col("sol_price")).alias("liquidity_usdt"),
    )


def _trading_calendar(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the trading dates, numbered from 1 to `days`, with their closing SOL prices."""
    closing_prices = prices.groupBy(date_of("minute_utc").alias("block_date_utc")).agg(
        max_by("sol_price", "minute_utc").alias("sol_price")
    )
    # A single-partition window is safe because there is only one row per date.
    running_window = Window.partitionBy(lit(0)).orderBy("block_date_utc")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        trades.select(block_date())
        .distinct()
        .join(closing_prices, "block_date_utc", "left")
        .withColumns(
            {
                "day_no": count("*").over(running_window),
                "days": count("*").over(full_window),
            }
        )
    )


def slippage_by_depth(matched: DataFrame) -> DataFrame:
    """Summarize price impact by direction and pool depth (digit count of the native balance)."""
    price_ratio = safe_divide(
        safe_divide("native_after", "token_after"),
        safe_divide("native_before", "token_before"),
    )
    price_impacts = matched.where(all_positive(*BALANCE_COLUMNS)).select(
        digit_count("native_before").alias("depth_digits"),
        "direction",
        F.abs(price_ratio - 1).alias("move"),
    )
    group_keys = ["depth_digits", "direction"]
    return (
        build_distribution(price_impacts, group_keys, "move")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            safe_divide(F.sum(col("move") * col("rows")), F.sum("rows")).alias(
                "mean_move"
            ),
            *[
                percentile("move", percent).alias(f"p{percent}_move")
                for percent in (50, 90, 99)
            ],
            F.max("move").alias("max_move"),
        )
    )
