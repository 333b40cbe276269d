"""Token rotation analysis: which tokens traders buy after selling others."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, stack

from swapflow.functions.amounts import has_direction, is_buy, is_sell
from swapflow.functions.times import HOUR
from swapflow.operators.graph import page_rank
from swapflow.operators.ordered import KeyedOrdering
from swapflow.storage.scratch import materialize


def build_rotation_edges(trades: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Build edges weighted by how often a wallet sells `source` and its next trade buys `target`."""
    # A token-to-token swap is a sell and a buy in the same transaction, so sort sells first.
    sort_cols = ["block_time", "slot", "tx_idx", desc("direction"), "coin"]
    ordering = KeyedOrdering(["signing_wallet"], sort_cols)
    lag_cols = ["block_time", "direction", "coin"]
    lagged_trades = ordering.over_distinct(
        trades.where(has_direction()).select(
            "signing_wallet", "slot", "tx_idx", *lag_cols
        ),
        lambda df: ordering.with_previous(df, *lag_cols),
    )
    is_rotation = (
        is_sell("previous.direction")
        & is_buy()
        & (col("coin") != col("previous.coin"))
        & (col("block_time") - col("previous.block_time") <= lit(max_gap))
    )
    return (
        lagged_trades.where(is_rotation)
        .groupBy(col("previous.coin").alias("source"), col("coin").alias("target"))
        .agg(count("*").alias("weight"))
    )


def rotation_rank(trades: DataFrame) -> DataFrame:
    """Compute each coin's weighted in-degree, out-degree and PageRank in the rotation graph."""
    edges = materialize(build_rotation_edges(trades))
    endpoints = stack(
        lit(2), "target", "weight", lit(None), "source", lit(None), "weight"
    )
    return (
        edges.select(endpoints.alias("coin", "moves_in", "moves_out"))
        .groupBy("coin")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
        .fillna(0)
        .join(page_rank(edges).withColumnRenamed("vertex", "coin"), "coin")
    )
