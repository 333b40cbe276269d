"""Detection of wallet rings that repeatedly buy the same coins in the same blocks.

The buyers of one coin in one slot form a co-buy group. Two wallets are linked if they co-buy enough
distinct coins. The result is exact, without enumerating all pairs in a large group:

* In a small group each wallet has fewer than `SMALL_MEETING` co-buyers, so pairs are enumerated.
* Wallets that belong to exactly the same large groups are collapsed into one *profile*. Links that
  large groups alone establish are computed between profiles and weighted by their wallet counts.
* Prefix filtering: profiles are compared only if they share a group outside their most frequent
  coins, as every linked pair must.
* Wallet pairs from small groups also count the coins that their profiles co-buy.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    stack,
    struct,
)

from swapflow.functions.amounts import is_buy
from swapflow.operators.graph import connected_components
from swapflow.operators.lookup import Dimension
from swapflow.operators.pairs import bucket_pairs, group_identical_sets, shared_items
from swapflow.storage.scratch import materialize

SMALL_MEETING = 32

_CO_BUY_KEYS = ["coin", "slot"]


def detect_rings(trades: DataFrame, min_coins: int = 3) -> DataFrame:
    """Return each linked wallet with its ring ID (the smallest wallet), ring size and degree."""
    edges = materialize(_ring_edges(_co_buy_memberships(trades, min_coins), min_coins))
    members = connected_components(edges).toDF("signing_wallet", "ring_id", "ring_size")
    degrees = edges.groupBy(col("a").alias("signing_wallet")).agg(
        F.sum("links").alias("links")
    )
    return members.join(degrees, "signing_wallet")


def _co_buy_memberships(trades: DataFrame, min_coins: int) -> DataFrame:
    """Return group memberships and sizes for wallets that co-buy at least `min_coins` coins."""
    buys = materialize(
        trades.where(is_buy())
        .select(col("signing_wallet").alias("member"), *_CO_BUY_KEYS)
        .distinct()
    )
    groups = (
        buys.groupBy(*_CO_BUY_KEYS).agg(count("*").alias("buyers")).where("buyers > 1")
    )
    memberships = buys.join(materialize(groups), _CO_BUY_KEYS)
    eligible_wallets = (
        memberships.groupBy("member")
        .agg(count_distinct("coin").alias("coins"))
        .where(col("coins") >= min_coins)
    )
    return materialize(
        memberships.join(materialize(eligible_wallets), "member", "left_semi")
    )


def _ring_edges(memberships: DataFrame, min_coins: int) -> DataFrame:
    """Return edges between wallets `a` and `b` of a ring, each adding `links` to `a`'s degree."""
    small = memberships.where(col("buyers") <= SMALL_MEETING)
    large = memberships.where(col("buyers") > SMALL_MEETING)
    co_buys = (
        small.select(*_CO_BUY_KEYS, col("member").alias("a"))
        .join(small.select(*_CO_BUY_KEYS, col("member").alias("b")), _CO_BUY_KEYS)
        .where(col("a") < col("b"))
        .select("a", "b", "coin", lit(False).alias("in_crowd"))
    )
    if large.isEmpty():
        return _wallet_edges(co_buys, min_coins)

    profiles = materialize(group_identical_sets(large, _CO_BUY_KEYS))
    co_buys = materialize(co_buys.distinct())
    all_co_buys = co_buys.unionByName(
        _shared_coins_in_large_groups(
            co_buys.select("a", "b").distinct(), profiles, large
        )
    )
    return _wallet_edges(all_co_buys, min_coins).union(
        _profile_edges(profiles, large, min_coins)
    )


def _wallet_edges(co_buys: DataFrame, min_coins: int) -> DataFrame:
    """Return bidirectional edges that depend on a small group; `_profile_edges` covers the rest."""
    return (
        co_buys.groupBy("a", "b", "coin")
        .agg(bool_or("in_crowd").alias("in_crowd"))
        .groupBy("a", "b")
        .agg(count("*").alias("coins"), count_if("in_crowd").alias("crowd_coins"))
        .where((col("coins") >= min_coins) & (col("crowd_coins") < min_coins))
        .select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
        .withColumn("links", lit(1).cast("bigint"))
    )


def _shared_coins_in_large_groups(
    pairs: DataFrame, profiles: DataFrame, large: DataFrame
) -> DataFrame:
    """Return the coins each wallet pair co-buys in large groups, computed once per profile pair."""
    pairs = pairs.toDF("wallet_a", "wallet_b")
    profile = struct(col("representative").alias("member"), "size")
    for side in ("a", "b"):
        wallet_profiles = profiles.select(
            col("member").alias(f"wallet_{side}"), profile.alias(side)
        )
        pairs = pairs.join(wallet_profiles, f"wallet_{side}")
    pairs = materialize(pairs)
    shared_coins = (
        shared_items(pairs.select("a", "b").distinct(), large, _CO_BUY_KEYS)
        .drop("slot")
        .distinct()
    )
    return pairs.join(materialize(shared_coins), ["a", "b"]).select(
        col("wallet_a").alias("a"),
        col("wallet_b").alias("b"),
        "coin",
        lit(True).alias("in_crowd"),
    )


def _profile_edges(profiles: DataFrame, large: DataFrame, min_coins: int) -> DataFrame:
    """Return edges for the links established by large groups alone.

    Each wallet gets an edge to its profile's representative, weighted by its number of such links.
    Linked representatives are connected by zero-weight edges.
    """
    representatives = profiles.where(col("member") == col("representative")).drop(
        "representative"
    )
    prefixes = materialize(
        _drop_most_frequent_coins(large.join(representatives, "member"), min_coins - 1)
    )
    profile = struct("member", "size", "twins")
    candidates = (
        bucket_pairs(
            prefixes.select(*_CO_BUY_KEYS, "member", "size", "twins"), _CO_BUY_KEYS
        )
        .distinct()
        .union(representatives.where(col("twins") > 1).select(profile, profile))
    )
    linked_pairs = materialize(
        shared_items(candidates, large, _CO_BUY_KEYS)
        .groupBy("a", "b")
        .agg(count_distinct("coin").alias("coins"))
        .where(col("coins") >= min_coins)
        .select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
        .distinct()
    )
    neighbour_count = col("b.twins") - (col("a.member") == col("b.member")).cast("int")
    degrees = linked_pairs.groupBy(col("a.member").alias("representative")).agg(
        F.sum(neighbour_count).alias("links")
    )
    return (
        Dimension(degrees, "representative")
        .attach_to(profiles, "inner")
        .select("member", "representative", "links")
        .union(linked_pairs.select("a.member", "b.member", lit(0)))
    )


def _drop_most_frequent_coins(memberships: DataFrame, top_n: int) -> DataFrame:
    """Drop each member's rows for the `top_n` of its coins that are most frequent overall.

    Two members that co-buy more than `top_n` coins still share a group afterwards, because the
    least frequent of those coins is in neither member's top `top_n`.
    """
    coin_counts = Dimension(
        memberships.groupBy("coin").agg(count("*").alias("visits")), "coin"
    )
    frequency_window = Window.partitionBy("member").orderBy(desc("visits"), "coin")
    top_coins = (
        coin_counts.attach_to(memberships.select("member", "coin").distinct())
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= top_n)
    )
    return memberships.join(materialize(top_coins), ["member", "coin"], "left_anti")
