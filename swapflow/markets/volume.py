"""Trading volume and prices per token. Duplicate trades are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    lit,
    struct,
    when,
)

from swapflow.functions.amounts import (
    ASSUMED_DECIMALS,
    has_direction,
    to_sol,
    to_tokens,
    is_buy,
    is_sell,
    abs_decimal,
    safe_divide,
    total,
    usdt_value,
)
from swapflow.functions.times import HOUR, SLICE, block_date, floor_time
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import SUM, KeyedOrdering
from swapflow.plans.first_trades import FIRST_DATE
from swapflow.plans.prices import with_sol_price
from swapflow.plans.records import distinct_trades
from swapflow.storage.scratch import materialize

MAX_DECIMALS = 18

_DATE_COLUMN = "block_date_utc"


def build_candles(trades: DataFrame, interval: timedelta = SLICE) -> DataFrame:
    """Build OHLCV candles per coin and interval, priced in SOL per token."""
    sol = F.abs(to_sol("lamports"))
    tokens = F.abs(to_tokens("coin_amount"))
    sort_key = struct("slot", "tx_idx", "price")
    nonzero_trades = trades.where((col("coin_amount") != 0) & (col("lamports") != 0))
    columns = [
        "coin",
        "block_time",
        "slot",
        "tx_idx",
        "direction",
        "coin_amount",
        "lamports",
    ]
    return (
        distinct_trades(nonzero_trades, *columns)
        .withColumn("price", safe_divide(sol, tokens))
        .groupBy("coin", floor_time("block_time", interval).alias("slice_start"))
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            safe_divide(F.sum(sol), F.sum(tokens)).alias("vwap"),
            F.sum(sol).alias("sol_volume"),
            count("*").alias("trades"),
            count_if(is_buy()).alias("buys"),
        )
    )


def rolling_hourly_volume(trades: DataFrame) -> DataFrame:
    """Compute each coin's rolling one-hour volume and buy share at every trade timestamp.

    A sliding frame would re-aggregate a full hour for every row, with one task per coin. Instead,
    each timestamp's totals are added to their own hourly bucket and carried into the next, where
    they expire one hour after that timestamp. A running sum per coin and bucket gives every window.
    """
    metric_cols = ["trades_1h", "buy_lamports_1h", "sell_lamports_1h"]
    lamports = abs_decimal("lamports")
    is_carryover = col("carried")
    valid_trades = trades.where(has_direction() & col("lamports").isNotNull())
    deltas = (
        distinct_trades(valid_trades, "coin", "block_time", "direction", "lamports")
        .groupBy("coin", "block_time")
        .agg(
            count("*"),
            total(lamports, where=is_buy()),
            total(lamports, where=is_sell()),
        )
        .toDF("coin", "block_time", *metric_cols)
        .withColumn("carried", explode(lit([False, True])))
        .withColumn("at", col("block_time") + lit(HOUR) * is_carryover.cast("int"))
        .withColumn("hour", floor_time("at", HOUR))
    )
    running_window = Window.partitionBy("coin", "hour").orderBy("at")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_sums = {
        name: F.sum(when(is_carryover, col(name)).otherwise(0)).over(full_window)
        + F.sum(when(is_carryover, -col(name)).otherwise(col(name))).over(
            running_window
        )
        for name in metric_cols
    }
    buy_volume = col("buy_lamports_1h")
    sell_volume = col("sell_lamports_1h")
    return (
        deltas.withColumns(rolling_sums)
        .where(~is_carryover)
        .select(
            "coin",
            "block_time",
            *metric_cols,
            safe_divide(buy_volume, buy_volume + sell_volume).alias("buy_share")
        )
    )


def top_tokens(trades: DataFrame, prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` coins by volume per date, with volume share and previous-day rank.

    The previous rank may fall outside the top N, so all coins are ranked. Ranking uses range
    partitioning to avoid processing an entire date in one task.
    """
    valid_trades = trades.dropna(subset=["lamports"])
    volumes = (
        with_sol_price(
            distinct_trades(valid_trades, "coin", "block_time", "lamports"), prices
        )
        .groupBy(block_date(), "coin")
        .agg(
            total(abs_decimal("lamports")).alias("lamports"),
            total(usdt_value()).alias("usdt_volume"),
            lit(1).alias("coins"),
        )
    )
    ordering = KeyedOrdering([_DATE_COLUMN], [desc("lamports"), "coin"])
    ranked = ordering.with_running(
        ordering.in_ranges(volumes), SUM, "coins", "lamports"
    )
    rank = col("coins_through").cast("int")
    prev_ranks = ranked.select(
        date_add(_DATE_COLUMN, 1).alias(_DATE_COLUMN),
        "coin",
        rank.alias("previous_rank"),
    )

    top_coins = materialize(
        ranked.where(rank <= top_n).join(prev_ranks, [_DATE_COLUMN, "coin"], "left")
    )
    return top_coins.join(
        _count_top_token_wallets(valid_trades, top_coins), [_DATE_COLUMN, "coin"]
    ).select(
        _DATE_COLUMN,
        rank.alias("volume_rank"),
        "coin",
        "lamports",
        "wallets",
        "usdt_volume",
        safe_divide("lamports", "lamports_total").alias("volume_share"),
        "previous_rank",
    )


def _count_top_token_wallets(trades: DataFrame, top_coins: DataFrame) -> DataFrame:
    """Count distinct wallets for `top_coins`, which is safe to broadcast at N rows per date."""
    return (
        trades.select(block_date(), "coin", "signing_wallet")
        .join(broadcast(top_coins), [_DATE_COLUMN, "coin"], "left_semi")
        .groupBy(_DATE_COLUMN, "coin")
        .agg(count_distinct("signing_wallet").alias("wallets"))
    )


def volume_at_declared_decimals(
    trades: DataFrame, token_decimals: DataFrame
) -> DataFrame:
    """Compute each coin's volume and average price using the decimals declared by its mint.

    Missing, out-of-range or conflicting decimals default to six and are flagged as `assumed`.
    """
    declared_decimals = (
        token_decimals.where(col("decimals").between(0, MAX_DECIMALS))
        .groupBy("coin")
        .agg(
            when(F.min("decimals") == F.max("decimals"), F.min("decimals")).alias(
                "declared"
            )
        )
    )
    decimals = coalesce("declared", lit(ASSUMED_DECIMALS))
    amount_cols = ["coin_amount", "lamports"]
    return (
        distinct_trades(trades.dropna(subset=amount_cols), "coin", *amount_cols)
        .groupBy("coin")
        .agg(
            count("*").alias("trades"),
            F.sum(abs_decimal("coin_amount")).alias("raw_tokens"),
            F.sum(abs_decimal("lamports")).alias("lamports"),
        )
        .join(declared_decimals, "coin", "left")
        .select(
            "coin",
            decimals.alias("decimals"),
            col("declared").isNull().alias("assumed"),
            "trades",
            safe_divide("raw_tokens", F.pow(lit(10), decimals)).alias("token_volume"),
            to_sol("lamports").alias("sol_volume"),
        )
        .withColumn("avg_price_sol", safe_divide("sol_volume", "token_volume"))
    )


def cohort_survival(trades: DataFrame, launches: DataFrame) -> DataFrame:
    """Compute active coins, wallets and volume per launch-date cohort and age in days."""
    cohorts = Dimension(
        launches.select("coin", col(FIRST_DATE).alias("launch_date")), "coin"
    )
    cohort_sizes = cohorts.rows.groupBy("launch_date").agg(
        count("*").alias("cohort_coins")
    )
    cohort_trades = (
        cohorts.attach_to(trades, "inner")
        .withColumn("age_days", date_diff(block_date(), "launch_date"))
        .where(col("age_days") >= 0)
    )
    return (
        distinct_trades(
            cohort_trades,
            "launch_date",
            "age_days",
            "coin",
            "signing_wallet",
            "lamports",
        )
        .groupBy("launch_date", "age_days")
        .agg(
            count_distinct("coin").alias("active_coins"),
            count_distinct("signing_wallet").alias("wallets"),
            total(abs_decimal("lamports")).alias("lamports"),
        )
        .join(cohort_sizes, "launch_date")
        .select(
            "launch_date",
            "age_days",
            "cohort_coins",
            "active_coins",
            safe_divide("active_coins", "cohort_coins").alias("active_share"),
            "wallets",
            "lamports",
        )
    )
