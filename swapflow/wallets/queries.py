"""Query entry points that run the wallet analyses on a source directory."""

from pyspark.sql import DataFrame, SparkSession

from swapflow.plans.first_trades import launches
from swapflow.sources.tables import read_first_trades, read_swaps, read_trades
from swapflow.storage.warehouse import Warehouse
from swapflow.wallets import behaviour, estimates, holdings, rings


def wallet_positions(spark: SparkSession, source: str) -> DataFrame:
    """Compute buys, sells, token balance and net cash flow per wallet and token."""
    return holdings.compute_positions(read_trades(spark, source))


def wallet_fifo_profit(spark: SparkSession, source: str) -> DataFrame:
    """Compute the proceeds and FIFO cost basis of each wallet's realised profit."""
    return holdings.fifo_profit(read_trades(spark, source))


def wallet_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Group each wallet's trades into sessions, split by more than 30 minutes of inactivity."""
    return behaviour.sessionize(read_trades(spark, source))


def wash_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each token's volume that wallets buy and resell within a minute."""
    return behaviour.detect_wash_trading(read_trades(spark, source))


def launch_snipers(spark: SparkSession, source: str) -> DataFrame:
    """Find wallets that buy tokens within seconds of launch, and count their quick resales."""
    new_coins = launches(read_swaps(spark, source), read_first_trades(spark, source))
    return behaviour.detect_snipers(read_trades(spark, source), new_coins)


def wallet_rings(spark: SparkSession, source: str) -> DataFrame:
    """Detect rings of wallets that repeatedly buy the same tokens in the same blocks."""
    return rings.detect_rings(read_trades(spark, source))


def approx_active_wallets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct wallets per token and day, per token, per day and overall."""
    warehouse = Warehouse.at(spark, target)
    estimates.store_wallet_sketches(read_trades(spark, source), warehouse)
    return estimates.estimate_active_wallets(warehouse.wallet_sketches.read())


def approx_heavy_wallets(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy-hitter wallets, mostly bots, with a large share of all ingested trade rows."""
    return estimates.find_heavy_hitter_wallets(read_trades(spark, source))


def approx_similar_wallets(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of wallets that buy nearly the same tokens: copy traders or a common owner."""
    return estimates.find_similar_wallets(read_trades(spark, source))
