"""As-of trade valuation and multi-hop pricing for tokens without a direct price."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    stack,
    struct,
)

from swapflow.functions.amounts import (
    NATIVE_MINT,
    all_positive,
    safe_divide,
    usdt_value,
)
from swapflow.functions.columns import max_row_aggregates
from swapflow.functions.times import HOUR, MINUTE, date_of, elapsed, floor_time
from swapflow.operators.lookup import Dimension
from swapflow.plans.records import distinct_trades
from swapflow.storage.scratch import materialize


def value_trades_as_of(
    trades: DataFrame, prices: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Value each trade at the latest price known before the start of its minute.

    This avoids look-ahead bias from the current minute's close and forward-fills gaps up to
    `max_age`. Each price is exploded over the minutes it is valid for, so an equi-join suffices.
    """
    minute = col("minute_utc")
    next_price_minute = lead(minute).over(
        Window.partitionBy(date_of(minute)).orderBy(minute)
    )
    valid_minutes = least(
        elapsed(minute, next_price_minute, MINUTE), lit(max_age // MINUTE)
    )
    effective_prices = (
        prices.withColumn("served", valid_minutes)
        .select(
            minute.alias("price_minute"),
            "sol_price",
            explode(sequence(lit(1), "served")).alias("age"),
        )
        # A date's last price can overlap with the next date's prices; keep the latest per minute.
        .groupBy((col("price_minute") + lit(MINUTE) * col("age")).alias("minute_utc"))
        .agg(
            F.max("price_minute").alias("price_minute"),
            max_by("sol_price", "price_minute").alias("sol_price"),
        )
    )
    deduped_trades = distinct_trades(
        trades, "signature", "block_time", "coin", "lamports"
    )
    return (
        Dimension(effective_prices, "minute_utc")
        .attach_to(
            deduped_trades.withColumn("minute_utc", floor_time("block_time", MINUTE))
        )
        .select(*deduped_trades.columns, "price_minute", "sol_price")
        .withColumn("usdt_amount", usdt_value())
    )


def compute_routed_prices(swaps: DataFrame) -> DataFrame:
    """Price each coin in lamports per raw unit along its shortest route through pools.

    Runs a breadth-first search from the native coin, joining only the current frontier to the
    edges. Nearly all edges involve the native coin and are dropped after the first hop. Unreachable
    coins have null values.
    """
    edges = materialize(_exchange_rates(swaps))
    coins = edges.select("coin").distinct()
    root = coins.where(col("coin") == NATIVE_MINT).select(
        "coin",
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via"),
        lit(1.0).alias("lamports_per_unit"),
    )
    levels = [Dimension(root, "coin")]
    levels.append(_expand_frontier(levels, edges.where(col("via") == NATIVE_MINT)))
    non_native_edges = materialize(
        edges.where(~lit(NATIVE_MINT).isin(edges.coin, edges.via))
    )
    while not levels[-1].rows.isEmpty():
        levels.append(_expand_frontier(levels, non_native_edges))
    return coins.join(
        reduce(DataFrame.union, [level.rows for level in levels]), "coin", "left"
    )


def _exchange_rates(swaps: DataFrame) -> DataFrame:
    """Return each pair's latest rate in both directions, as units of `via` per unit of `coin`."""
    base_balance = "base_pool_balance_after"
    quote_balance = "quote_pool_balance_after"
    sort_cols = [
        "block_time",
        "signature",
        "market_id",
        "base_coin",
        base_balance,
        quote_balance,
    ]
    bidirectional_rates = stack(
        lit(2),
        *("base_coin", "quote_coin", safe_divide(quote_balance, base_balance)),
        *("quote_coin", "base_coin", safe_divide(base_balance, quote_balance)),
    )
    return (
        swaps.where(col("base_coin") != col("quote_coin"))
        .where(all_positive(base_balance, quote_balance))
        .groupBy(least("base_coin", "quote_coin"), greatest("base_coin", "quote_coin"))
        .agg(*max_row_aggregates(*sort_cols, "quote_coin"))
        .select(bidirectional_rates.alias("coin", "via", "rate"))
    )


def _expand_frontier(levels: list[Dimension], edges: DataFrame) -> Dimension:
    """Return the next BFS level, routing each coin via the frontier neighbour that sorts first."""
    out_edges = edges.select(
        col("via").alias("coin"), col("coin").alias("reached"), "rate"
    )
    # Edges are bidirectional, so any visited neighbour must be in the last two levels.
    visited = reduce(DataFrame.union, [level.rows for level in levels[-2:]])
    unit_price = (col("lamports_per_unit") * col("rate")).alias("lamports_per_unit")
    routes = (
        levels[-1]
        .attach_to(out_edges, "inner")
        .groupBy("reached")
        .agg(F.min(struct(col("coin").alias("via"), unit_price)).alias("route"))
        .select(col("reached").alias("coin"), lit(len(levels)).alias("hops"), "route.*")
    )
    return Dimension(routes.join(visited, "coin", "left_anti"), "coin")
