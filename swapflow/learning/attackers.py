"""Cluster sandwich attacker wallets by the operator that controls them.

Each operator is a connected component of a wallet graph with two kinds of edges:

* *Shared sandwiches*: one wallet opens and the other closes with exactly the same tokens.
* *Matching distinctive behavior*, which an operator's software produces in all of its wallets.
  Typical attacker behavior comes from off-the-shelf software, so it does not link wallets.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    hour,
    least,
    lit,
    minute,
    nullifzero,
    pmod,
    sin,
    var_samp,
    xxhash64,
)

from swapflow.functions.amounts import is_buy, safe_divide
from swapflow.learning.classifier import log_scale
from swapflow.learning.lookalikes import cluster_similar_profiles, with_typicality
from swapflow.mev.variants import is_split_wallet_victim
from swapflow.operators.graph import connected_components
from swapflow.plans.sandwiches import is_victim
from swapflow.storage.scratch import materialize

# Minimum fraction of the less active wallet's sandwiches that a pair must share to be linked.
MIN_SHARED_FRACTION = 0.05
# Allowed true difference between one operator's wallets, in within-wallet standard deviations.
WALLET_DRIFT = 0.2
# Standard deviation floor for constant features, such as a fixed gas limit.
_MIN_VARIATION = 0.05
_POOL_PROJECTIONS = 4


def behavior_features() -> dict[str, Column]:
    """Return per-sandwich features for the attacker's gas settings, timing, sizing and pools."""
    time_of_day = (hour("block_time") + minute("block_time") / 60) * (2 * math.pi / 24)
    front_size, victim_size = (
        log_scale(nullifzero(f"{leg}lamports")) for leg in ("front_", "")
    )
    # Each projection hashes pools into two buckets, so similar pool choices have similar means.
    pool_features = {
        f"pool_side_{seed}": pmod(xxhash64(lit(seed), "market_id"), lit(2))
        for seed in range(_POOL_PROJECTIONS)
    }
    return {
        "front_bid": log_scale("front_provided_gas_fee"),
        "back_bid": log_scale("back_provided_gas_fee"),
        "even_bid": (col("front_provided_gas_fee") % 1000 == 0).cast("int"),
        "gas_limit": log_scale("front_provided_gas_limit"),
        "time_cos": cos(time_of_day),
        "time_sin": sin(time_of_day),
        "sizing": front_size - victim_size,
        "victim_size": victim_size,
        "buying": is_buy().cast("int"),
        "pool_depth": log_scale(nullifzero("front_native_before")),
    } | pool_features


def cluster_attackers_by_operator(
    neighbours: DataFrame, min_sandwiches: int = 5
) -> DataFrame:
    """Assign each attacker wallet to an operator, identified by its lowest wallet address.

    Takes the output of `with_neighbours`. `shared_sandwiches`, `habit_group` and `stock_habits`
    hold the evidence; the last two are null for wallets with fewer than `min_sandwiches`, too small
    a sample to profile. The typical bid, gas limit and size ratio to the victim are geometric means.
    """
    attacks = materialize(_attack_features(neighbours))
    feature_cols = attacks.drop("a", "b").columns
    wallets = materialize(_aggregate_by_wallet(attacks, feature_cols))
    eligible = wallets.where(col("sandwiches") >= min_sandwiches)
    profiles = with_typicality(
        _scaled_wallet_profiles(eligible, feature_cols), len(feature_cols)
    )
    clusters = cluster_similar_profiles(
        profiles.where(~col("is_typical")), len(feature_cols)
    )
    typicality = profiles.select("member", "is_typical").toDF(
        "attacker", "stock_habits"
    )

    edges = _linked_wallet_pairs(attacks, wallets).union(clusters)
    operators = connected_components(edges).toDF(
        "attacker", "operator_id", "operator_wallets"
    )
    return (
        wallets.join(operators, "attacker", "left")
        .join(clusters.toDF("attacker", "habit_group"), "attacker", "left")
        .join(typicality, "attacker", "left")
        .select(
            "attacker",
            coalesce("operator_id", "attacker").alias("operator_id"),
            coalesce("operator_wallets", lit(1)).alias("operator_wallets"),
            "sandwiches",
            "shared_sandwiches",
            "habit_group",
            "stock_habits",
            expm1("front_bid").alias("typical_gas_bid"),
            expm1("gas_limit").alias("typical_gas_limit"),
            exp("sizing").alias("typical_size_ratio"),
        )
    )


def _attack_features(neighbours: DataFrame) -> DataFrame:
    """Return each sandwich's `behavior_features` and leg wallets `a` and `b` (often the same)."""
    wallet_cols = "front_signing_wallet", "back_signing_wallet"
    return neighbours.where(is_victim() | is_split_wallet_victim()).select(
        least(*wallet_cols).alias("a"),
        greatest(*wallet_cols).alias("b"),
        *[expr.alias(name) for name, expr in behavior_features().items()],
    )


def _aggregate_by_wallet(attacks: DataFrame, feature_cols: list[str]) -> DataFrame:
    return (
        attacks.withColumn("attacker", explode(array_distinct(array("a", "b"))))
        .groupBy("attacker")
        .agg(
            count("*").alias("sandwiches"),
            count_if(col("a") != col("b")).alias("shared_sandwiches"),
            *[avg(name).alias(name) for name in feature_cols],
            *[var_samp(name).alias(f"{name}_variance") for name in feature_cols],
        )
    )


def _linked_wallet_pairs(attacks: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return wallet pairs (`a`, `b`) that share sandwiches too often to be coincidental."""
    pairs = attacks.where(col("a") != col("b")).groupBy("a", "b").count()
    for key in ("a", "b"):
        pairs = pairs.join(
            wallets.select("attacker", "sandwiches").toDF(key, f"of_{key}"), key
        )
    return pairs.where(
        col("count") >= MIN_SHARED_FRACTION * least("of_a", "of_b")
    ).select("a", "b")


def _scaled_wallet_profiles(wallets: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Standardize each wallet's feature means by the pooled within-wallet standard deviation."""
    mean_exprs = array(*[avg(name) for name in feature_cols])
    variance_exprs = [
        safe_divide(
            F.sum(col(f"{name}_variance") * col("sandwiches")), F.sum("sandwiches")
        )
        for name in feature_cols
    ]
    means, pooled_variances = wallets.agg(mean_exprs, array(*variance_exprs)).first()
    scaled = [
        coalesce(col(name) - lit(mean), lit(0.0))
        / max(math.sqrt(variance or 0), _MIN_VARIATION)
        for name, mean, variance in zip(feature_cols, means, pooled_variances)
    ]
    return wallets.select(
        col("attacker").alias("member"),
        array(*scaled).alias("profile"),
        (1 / col("sandwiches") + WALLET_DRIFT**2).alias("noise"),
    )
