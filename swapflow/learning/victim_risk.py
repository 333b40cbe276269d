"""Predict the probability that a transaction is sandwiched in a pool.

Features use only what the trader knows at submission time: direction, size, gas settings and pool
depth. Post-trade balances and other transactions in the block would leak the label.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from swapflow.functions.amounts import LAMPORTS_PER_SOL, is_buy, abs_decimal
from swapflow.functions.times import in_period
from swapflow.learning.classifier import log_scale, train_classifier, with_probability
from swapflow.storage.scratch import materialize
from swapflow.storage.warehouse import Warehouse


def label_pool_transactions(flagged_trades: DataFrame) -> DataFrame:
    """Build one example per transaction and pool, labelled 1 if any of its trades was a victim."""
    return (
        flagged_trades.where(col("market_id").isNotNull())
        .groupBy("signature", "market_id")
        .agg(
            F.max("mev_victim_flg").alias("label"),
            F.min("block_time").alias("block_time"),
            avg(is_buy().cast("int")).alias("buy_share"),
            F.max(abs_decimal("lamports")).alias("size"),
            F.max("native_before").alias("depth"),
            F.max(abs_decimal("provided_gas_fee")).alias("bid"),
            F.max(abs_decimal("provided_gas_limit")).alias("gas_limit"),
        )
    )


def features() -> dict[str, Column]:
    """Return the model's feature expressions.

    Quadratic terms let the risk level off, since the largest traders are bots.
    """
    size = log_scale("size", typical=LAMPORTS_PER_SOL)
    depth = log_scale("depth", typical=100 * LAMPORTS_PER_SOL)
    bid = log_scale("bid", typical=100_000)
    return {
        "size": size,
        "size_squared": size * size,
        "depth": depth,
        "price_impact_squared": (size - depth) * (size - depth),
        "buying": col("buy_share") - 0.5,
        "buys_and_sells": ~col("buy_share").isin(0, 1),
        "bid": bid,
        "bid_squared": bid * bid,
        "no_bid": col("bid").isNull(),
        "gas_limit": log_scale("gas_limit", typical=300_000),
    }


def victim_risk(
    flagged_trades: DataFrame, warehouse: Warehouse, learn_before: date
) -> DataFrame:
    """Train on the examples before `learn_before` and predict a `risk` for the rest."""
    examples = materialize(label_pool_transactions(flagged_trades))
    is_train = in_period("block_time", None, learn_before)
    model_path = train_classifier(
        examples.where(is_train), features(), warehouse, "victim_risk", penalty=1e-3
    )
    scored = with_probability(examples.where(~is_train), features(), model_path, "risk")
    return scored.select("signature", "market_id", "label", "risk")
