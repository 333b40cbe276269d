"""Update the price and coin lookup tables at the start of every five-minute run."""

from pyspark.sql import DataFrame

from swapflow.jobs.dictionary import register_coins
from swapflow.jobs.prices import load_prices
from swapflow.operators.lookup import Dimension
from swapflow.session import run_concurrently
from swapflow.sources.tables import Sources
from swapflow.storage.warehouse import Warehouse


def update_lookups(
    batch: Sources, warehouse: Warehouse, seen_coins: DataFrame
) -> Dimension:
    """Load new price pages and register any `seen_coins` missing from the dictionary.

    Returns the dictionary entries needed to enrich the trades in `batch`.
    """
    _, coin_lookup = run_concurrently(
        warehouse.spark,
        lambda: load_prices(batch.price_pages, warehouse),
        lambda: register_coins(warehouse, batch.first_trades, seen_coins, batch.trades),
    )
    return coin_lookup
