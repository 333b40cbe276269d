"""Predict whether a new token still trades hours after launch, based on its first minutes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, struct

from swapflow.functions.amounts import (
    LAMPORTS_PER_SOL,
    is_buy,
    abs_decimal,
    safe_divide,
    total,
)
from swapflow.functions.times import DAY, HOUR, MINUTE, in_period, seconds_between
from swapflow.learning.classifier import log_scale, train_classifier, with_probability
from swapflow.operators.lookup import Dimension
from swapflow.plans.first_trades import FIRST_TIME
from swapflow.plans.records import distinct_trades, orient_swaps
from swapflow.storage.scratch import materialize
from swapflow.storage.warehouse import Warehouse

OPENING_WINDOW = 10 * MINUTE
SURVIVAL_THRESHOLD = 6 * HOUR
# Launches closer than this to the end of the data are excluded, as their labels are right-censored.
FOLLOW_UP_WINDOW = DAY


def build_launch_examples(
    trades: DataFrame, swaps: DataFrame, launches: DataFrame
) -> DataFrame:
    """Build one example per launch that traded within its `OPENING_WINDOW`.

    Features use only that window. `label` is 1 if the coin also traded at least
    `SURVIVAL_THRESHOLD` after its launch.
    """
    launch_time = col(FIRST_TIME)
    launch_dim = Dimension(launches.select("coin", FIRST_TIME), "coin")
    in_opening_window = col("block_time").between(
        launch_time, launch_time + lit(OPENING_WINDOW)
    )
    early_trades, early_swaps = (
        launch_dim.attach_to(df, "inner").where(in_opening_window)
        for df in (trades, orient_swaps(swaps))
    )
    last_trades = trades.groupBy("coin").agg(F.max("block_time").alias("last_trade"))
    end_of_data = trades.agg(F.max("block_time")).scalar()
    return (
        _early_trading_features(early_trades)
        .join(_initial_liquidity(early_swaps), "coin", "left")
        .join(last_trades, "coin")
        .where(launch_time + lit(FOLLOW_UP_WINDOW) <= end_of_data)
        .withColumn(
            "label",
            (col("last_trade") >= launch_time + lit(SURVIVAL_THRESHOLD)).cast("int"),
        )
    )


def _early_trading_features(early_trades: DataFrame) -> DataFrame:
    lamports = abs_decimal("lamports")
    elapsed_fraction = (
        seconds_between(FIRST_TIME, "block_time") / OPENING_WINDOW.total_seconds()
    )
    columns = [
        "coin",
        FIRST_TIME,
        "signing_wallet",
        "block_time",
        "direction",
        "lamports",
    ]
    return (
        distinct_trades(early_trades, *columns)
        .groupBy("coin", FIRST_TIME)
        .agg(
            count("*").alias("trades"),
            count_if(elapsed_fraction < 0.01).alias("instant_trades"),
            count_distinct("signing_wallet").alias("wallets"),
            count_if(is_buy()).alias("buys"),
            total(lamports).alias("volume"),
            total(lamports, where=is_buy()).alias("buy_volume"),
            avg(elapsed_fraction).alias("mean_elapsed"),
            F.max(elapsed_fraction).alias("last_elapsed"),
        )
    )


def _initial_liquidity(early_swaps: DataFrame) -> DataFrame:
    """Return the pool's native balance before each coin's first swap against the native coin."""
    first_swap = F.min(struct("block_time", "native_before"))
    return (
        early_swaps.where(col("direction").isNotNull() & (col("native_before") > 0))
        .groupBy("coin")
        .agg(first_swap["native_before"].alias("seed_liquidity"))
    )


def features() -> dict[str, Column]:
    """Return feature expressions for early liquidity, activity, volume, buy share and timing."""
    return {
        "seed_liquidity": log_scale("seed_liquidity", typical=80 * LAMPORTS_PER_SOL),
        "trades": log_scale("trades", typical=5),
        "instant_trades": log_scale("instant_trades", typical=1),
        "wallets": log_scale("wallets", typical=5),
        "volume": log_scale("volume", typical=LAMPORTS_PER_SOL),
        "buy_share": safe_divide("buys", "trades") - 0.5,
        "buy_volume_share": safe_divide("buy_volume", "volume") - 0.5,
        "mean_elapsed": col("mean_elapsed") - 0.5,
        "last_elapsed": col("last_elapsed") - 0.5,
    }


def survival_scores(
    examples: DataFrame, warehouse: Warehouse, learn_before: date
) -> DataFrame:
    """Train on the launches before `learn_before` and predict a `score` for the rest."""
    examples = materialize(examples)
    is_train = in_period(FIRST_TIME, None, learn_before)
    model_path = train_classifier(
        examples.where(is_train), features(), warehouse, "launch_survival", penalty=1e-2
    )
    scored = with_probability(
        examples.where(~is_train), features(), model_path, "score"
    )
    return scored.select("coin", "label", "score")
