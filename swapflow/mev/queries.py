"""Maximal extractable value (MEV) analysis queries over a source directory."""

from pyspark.sql import DataFrame, SparkSession

from swapflow.mev import economics, exposure, roles, variants
from swapflow.plans.first_trades import first_trade_times
from swapflow.plans.matching import read_matched
from swapflow.plans.prices import minute_prices
from swapflow.plans.queries import mev_flags
from swapflow.plans.sandwiches import sandwiches, with_attacker, with_neighbours
from swapflow.sources.tables import (
    read_first_trades,
    read_price_pages,
    read_swaps,
    read_trades,
)


def sandwich_profit(spark: SparkSession, source: str) -> DataFrame:
    """Return each sandwich's profit before and after fees, in lamports and USDT."""
    prices = minute_prices(read_price_pages(spark, source))
    return economics.compute_profits(
        read_matched(spark, source, then=sandwiches), prices
    )


def sandwich_victim_loss(spark: SparkSession, source: str) -> DataFrame:
    """Return each victim's loss relative to the same trade executed without the attack."""
    return economics.compute_victim_losses(read_matched(spark, source, then=sandwiches))


def attacker_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank all sandwich attackers by net profit."""
    return economics.rank_attackers(read_matched(spark, source, then=sandwiches))


def victim_wallet_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Return the attack count, affected volume and top attacker for each sandwiched wallet."""
    return exposure.exposure_by_victim(read_matched(spark, source, then=with_attacker))


def mev_by_market(spark: SparkSession, source: str) -> DataFrame:
    """Return the sandwich rate and attacker concentration for each pool."""
    return exposure.exposure_by_market(read_matched(spark, source, then=with_attacker))


def mev_by_token_age(spark: SparkSession, source: str) -> DataFrame:
    """Return sandwich rate and volume by time since a token's first trade."""
    swaps = read_swaps(spark, source)
    first_times = first_trade_times(swaps, read_first_trades(spark, source))
    return exposure.exposure_by_token_age(
        read_trades(spark, source), swaps, first_times
    )


def victim_rate_by_size(spark: SparkSession, source: str) -> DataFrame:
    """Return the victim rate by trade size, pool depth and direction."""
    return exposure.exposure_by_trade_size(mev_flags(spark, source))


def mev_daily_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return daily trading activity for victims, attackers and other traders, with totals."""
    prices = minute_prices(read_price_pages(spark, source))
    return roles.daily_rollup(mev_flags(spark, source), prices)


def fee_by_mev_role(spark: SparkSession, source: str) -> DataFrame:
    """Return daily fees and gas usage for attackers, victims and other traders."""
    return roles.fees_by_role(mev_flags(spark, source))


def sandwich_wide(spark: SparkSession, source: str) -> DataFrame:
    """Find sandwiches, allowing multiple victims or other transactions between the legs."""
    return variants.detect_wide_sandwiches(
        read_trades(spark, source), read_swaps(spark, source)
    )


def sandwich_split_wallets(spark: SparkSession, source: str) -> DataFrame:
    """Find wallet pairs where one front-runs a victim and the other back-runs it."""
    return variants.find_split_wallet_pairs(
        read_matched(spark, source, then=with_neighbours)
    )


def atomic_arbitrage(spark: SparkSession, source: str) -> DataFrame:
    """Find transactions that both buy and sell the same token, and compute their profit."""
    return variants.detect_atomic_arbitrages(read_trades(spark, source))
