"""Query entry points that run the token and pool analyses on a source directory."""

from pyspark.sql import DataFrame, SparkSession

from swapflow.markets import (
    gas,
    holders,
    markouts,
    pools,
    providers,
    rotation,
    valuation,
    volume,
)
from swapflow.plans.first_trades import launches
from swapflow.plans.matching import select_best_matches, read_matched
from swapflow.plans.prices import minute_prices
from swapflow.sources.tables import (
    read_first_trades,
    read_price_pages,
    read_swaps,
    read_token_decimals,
    read_trades,
)


def token_candles(spark: SparkSession, source: str) -> DataFrame:
    """Build five-minute OHLCV candles for each token."""
    return volume.build_candles(read_trades(spark, source))


def token_rolling_volume(spark: SparkSession, source: str) -> DataFrame:
    """Compute each token's rolling one-hour volume and buy share at every trade timestamp."""
    return volume.rolling_hourly_volume(read_trades(spark, source))


def top_tokens_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily top ten tokens by volume, with USDT volume, share and previous-day rank."""
    prices = minute_prices(read_price_pages(spark, source))
    return volume.top_tokens(read_trades(spark, source), prices)


def token_volume_true_decimals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each token's volume and average price using its declared decimals instead of six."""
    decimals = read_token_decimals(spark, source)
    return volume.volume_at_declared_decimals(read_trades(spark, source), decimals)


def launch_cohort_survival(spark: SparkSession, source: str) -> DataFrame:
    """Track active tokens and volume over time for each daily launch cohort."""
    new_coins = launches(read_swaps(spark, source), read_first_trades(spark, source))
    return volume.cohort_survival(read_trades(spark, source), new_coins)


def pool_balance_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Summarize balance discontinuities between consecutive swaps in each pool."""
    return pools.find_balance_discontinuities(read_matched(spark, source))


def liquidity_pull_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Detect pools whose native balance dropped sharply between consecutive swaps."""
    return pools.detect_liquidity_pulls(read_swaps(spark, source))


def pool_price_spreads(spark: SparkSession, source: str) -> DataFrame:
    """Compute the closing price spread across each token's pools per five-minute interval."""
    return pools.price_spreads(read_swaps(spark, source))


def pool_liquidity_daily(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot end-of-day balances, price and USDT liquidity per pool, including inactive pools."""
    prices = minute_prices(read_price_pages(spark, source))
    return pools.daily_liquidity(
        read_matched(spark, source), read_trades(spark, source), prices
    )


def slippage_by_depth(spark: SparkSession, source: str) -> DataFrame:
    """Summarize price impact by pool depth and direction, with exact percentiles."""
    return pools.slippage_by_depth(read_matched(spark, source))


def trade_value_asof(spark: SparkSession, source: str) -> DataFrame:
    """Value each trade at the latest price known before it."""
    prices = minute_prices(read_price_pages(spark, source))
    return valuation.value_trades_as_of(read_trades(spark, source), prices)


def token_route_prices(spark: SparkSession, source: str) -> DataFrame:
    """Price each token in the native coin along its shortest route through pools."""
    return valuation.compute_routed_prices(read_swaps(spark, source))


def token_rotation_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank tokens by how strongly traders rotate into them after selling others."""
    return rotation.rotation_rank(read_trades(spark, source))


def approx_fee_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate hourly quantiles of gas bids."""
    return gas.hourly_gas_bid_quantiles(read_trades(spark, source))


def pool_provider_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily fee income and impermanent loss for each pool's liquidity providers."""
    return providers.provider_returns(read_matched(spark, source))


def token_holders_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute each token's end-of-day holder count, entries, exits and top-ten holder share."""
    return holders.daily_holders(read_trades(spark, source))


def trade_markouts(spark: SparkSession, source: str) -> DataFrame:
    """Compare each trade's price with its pool's price 1, 5 and 60 minutes later."""
    return markouts.compute_markouts(
        select_best_matches(read_matched(spark, source)), read_trades(spark, source)
    )
