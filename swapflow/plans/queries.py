"""Enrichment steps exposed as queries over a source directory."""

from pyspark.sql import DataFrame, SparkSession

from swapflow.operators.shards import SHARD
from swapflow.plans import first_trades, metrics, prices, records, sandwiches
from swapflow.plans.matching import select_best_matches, read_matched
from swapflow.sources.tables import (
    read_first_trades,
    read_price_pages,
    read_swaps,
    read_trades,
)


def swap_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Normalize pool swaps to token and native sides, and deduplicate them."""
    return records.normalize_swaps(read_swaps(spark, source))


def trade_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate trades, adding row counts and first and last ingestion times."""
    return records.deduplicate_with_counts(read_trades(spark, source))


def trade_time_columns(spark: SparkSession, source: str) -> DataFrame:
    """Derive each transaction's UTC date, minute, GMT+3 time and formatted timestamps."""
    return records.transaction_times(read_trades(spark, source))


def trade_swap_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each trade to its pool and the pool's balances, keeping unmatched trades."""
    return read_matched(spark, source).drop(SHARD)


def trade_best_match(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per trade, with the swap whose balance changes best match its amounts."""
    return select_best_matches(read_matched(spark, source))


def trade_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each trade's scaled amounts, pool price, slippage, USDT value and pool liquidity."""
    minute_prices = prices.minute_prices(read_price_pages(spark, source))
    priced_trades = prices.with_sol_price(read_matched(spark, source), minute_prices)
    return metrics.with_metrics(priced_trades).select(*metrics.METRIC_COLUMNS)


def sandwich_detect(spark: SparkSession, source: str) -> DataFrame:
    """Return each sandwich attack with its attacker, victim and three transactions."""
    return read_matched(spark, source, then=sandwiches.sandwich_alerts)


def sandwich_legs(spark: SparkSession, source: str) -> DataFrame:
    """Return the attacker's front-run and back-run trades for each sandwich."""
    return read_matched(spark, source, then=sandwiches.attacker_legs)


def mev_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag each matched trade as a sandwich leg, a victim or neither."""
    return read_matched(spark, source, then=sandwiches.flag_sandwiches)


def mev_flags_per_type(spark: SparkSession, source: str) -> DataFrame:
    """Flag matched trades, emitting one row per type for a leg shared by two sandwiches."""
    return read_matched(spark, source, then=sandwiches.flag_per_type)


def price_bars_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse each ingested one-minute bar into typed, named columns."""
    return prices.parse_bars(read_price_pages(spark, source))


def first_trades_replay(spark: SparkSession, source: str) -> DataFrame:
    """Replay how five-minute runs register new coins, flagging errors caused by late swaps."""
    registrations = first_trades.replay_registrations(read_swaps(spark, source))
    return first_trades.unlisted(registrations, read_first_trades(spark, source))
