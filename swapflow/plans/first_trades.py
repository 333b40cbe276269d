"""Compute the first-trade time of each coin.

Every swap counts, regardless of its direction, balances or late arrival. A table of known coins
has `coin` and `token_first_trade_time_utc`, and may contain multiple rows per coin.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from swapflow.functions.times import (
    DAY,
    RUN_DELAY,
    SLICE,
    ceil_time,
    date_of,
    floor_time,
)
from swapflow.operators.lookup import Dimension
from swapflow.plans.records import orient_swaps

FIRST_TIME = "token_first_trade_time_utc"
FIRST_DATE = "token_first_trade_dt"


def first_trade_columns(time: Column) -> list[Column]:
    """Return the first-trade time and date, aliased to their published column names."""
    return [time.alias(FIRST_TIME), date_of(time).alias(FIRST_DATE)]


def first_swaps(swaps: DataFrame) -> DataFrame:
    """Return one row per coin with the time and date of its earliest swap."""
    return (
        orient_swaps(swaps)
        .groupBy("coin")
        .agg(*first_trade_columns(F.min("block_time")))
    )


def unlisted(coins: DataFrame, known_coins: DataFrame) -> DataFrame:
    """Return the rows of `coins` missing from `known_coins`. Aggregate to one row per coin first.

    Uses an outer join because Spark pushes an anti join below that aggregation if `known_coins`
    looks small enough to broadcast. If it turns out larger, one task sorts all swaps of a coin.
    """
    known_keys = known_coins.select("coin").distinct().withColumn("_listed", lit(True))
    return (
        coins.join(known_keys, "coin", "left")
        .where(col("_listed").isNull())
        .drop("_listed")
    )


def launches(swaps: DataFrame, known_coins: DataFrame) -> DataFrame:
    """Return the earliest swap time and date of each coin that is not in `known_coins`."""
    return unlisted(first_swaps(swaps), known_coins)


def first_trade_times(swaps: DataFrame, known_coins: DataFrame) -> DataFrame:
    """Return each coin's earliest time in `known_coins`, falling back to its earliest swap."""
    return _combine_listed_and_seen(first_swaps(swaps), known_coins).select(
        "coin", coalesce("listed_time", "seen_time").alias(FIRST_TIME)
    )


def traded_coins(first_times: DataFrame, trades: DataFrame) -> Dimension:
    """Build a `first_times` lookup for only the coins in `trades`, as most coins are inactive."""
    active_coins = trades.select("coin").distinct()
    return Dimension(first_times.join(active_coins, "coin", "left_semi"), "coin")


def merge_outcomes(
    seen: DataFrame, known_coins: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge `seen` with `known_coins`, keeping the earliest first-trade time per coin.

    `outcome` is `inserted`, `corrected` or `kept`, and `listed_rows` counts the coin's rows in
    `known_coins`. `extra_aggs` are additional aggregates over those rows.
    """
    outcome = (
        when(col("listed_rows") == 0, "inserted")
        .when(col("seen_time") < col("listed_time"), "corrected")
        .otherwise("kept")
    )
    return (
        _combine_listed_and_seen(seen, known_coins, *extra_aggs)
        .select(
            "*",
            *first_trade_columns(least("listed_time", "seen_time")),
            outcome.alias("outcome"),
        )
        .drop("listed_time", "seen_time")
    )


def _combine_listed_and_seen(
    seen: DataFrame, known_coins: DataFrame, *extra_aggs: Column
) -> DataFrame:
    seen_times = seen.select("coin", col(FIRST_TIME).alias("seen_time"))
    return (
        known_coins.unionByName(seen_times, allowMissingColumns=True)
        .groupBy("coin")
        .agg(
            F.min(FIRST_TIME).alias("listed_time"),
            F.min("seen_time").alias("seen_time"),
            count(FIRST_TIME).alias("listed_rows"),
            *extra_aggs,
        )
    )


def replay_registrations(swaps: DataFrame) -> DataFrame:
    """Simulate how five-minute incremental runs would register each coin, in one aggregation.

    Each run reads the swaps ingested so far for its slice's date. `registered_at` is the first run
    to see the coin, and the first-trade time is the earliest swap visible to that run.
    `missed_earlier` is true if an earlier swap arrived after that run, or too late for any run.
    """
    first_run_of_date = floor_time("block_time", DAY) + lit(RUN_DELAY)
    seen_at = greatest(ceil_time("ingested_at", SLICE), first_run_of_date)
    observation = when(
        seen_at < first_run_of_date + lit(DAY),
        struct(seen_at.alias("run"), "block_time"),
    )
    return (
        orient_swaps(swaps, "ingested_at")
        .groupBy("coin")
        .agg(F.min(observation).alias("first"), F.min("block_time").alias("earliest"))
        .where(col("first").isNotNull())
        .select(
            "coin",
            *first_trade_columns(col("first.block_time")),
            col("first.run").alias("registered_at"),
            (col("earliest") < col("first.block_time")).alias("missed_earlier"),
        )
    )
