"""Streaming upserts into tables with one row per key: new coins, pool states and minute prices.

Each micro-batch is aggregated to one row per key and merged with the stored rows using the same
aggregation. The result is independent of arrival order, late data is never dropped, and the table
itself is the only state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from swapflow.functions.amounts import all_positive, pool_price
from swapflow.jobs.prices import record_rejected_pages
from swapflow.plans.first_trades import FIRST_TIME, unlisted
from swapflow.plans.prices import latest_quotes, latest_quote_aggregates
from swapflow.plans.records import orient_swaps
from swapflow.session import run_concurrently
from swapflow.storage.table import LiveTable
from swapflow.storage.warehouse import Warehouse
from swapflow.streaming.sinks import start_foreach_batch

BATCHES_PER_SETTLEMENT = 60


def start_new_coins(
    swaps: DataFrame,
    first_trades: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Upsert each unlisted coin's first swap and first ingest time into `warehouse.new_coins`."""
    coin_events = orient_swaps(swaps, "ingested_at").select(
        "coin",
        col("block_time").alias(FIRST_TIME),
        col("market_id").alias("first_market_id"),
        col("ingested_at").alias("first_ingested_at"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.new_coins
        _upsert_batch(table, unlisted(table.reduced(batch_df), first_trades), batch_id)

    return [
        start_foreach_batch(coin_events, write_batch, warehouse, "new_coins", every)
    ]


def start_pool_states(
    swaps: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Upsert each pool's latest post-swap balances and price into `warehouse.pool_states`."""
    is_valid = col("direction").isNotNull() & all_positive(
        "native_after", "token_after"
    )
    states = orient_swaps(swaps).where(is_valid).select("*", pool_price())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.pool_states
        _upsert_batch(table, table.reduced(batch_df), batch_id)

    return [start_foreach_batch(states, write_batch, warehouse, "pool_states", every)]


def _upsert_batch(table: LiveTable, updates: DataFrame, batch_id: int) -> None:
    """Append updates and compact periodically, so most batches don't read or rewrite the table."""
    table.changes.add(updates)
    if (batch_id + 1) % BATCHES_PER_SETTLEMENT == 0:
        table.settle()


def start_live_prices(
    price_pages: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Upsert each minute's latest close and source page count into `warehouse.live_prices`.

    Invalid pages are written to `warehouse.price_rejects`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        page_count = count_distinct("page_id").alias("pages")
        updates = latest_quotes(
            batch_df, page_count, lit(None).cast("bigint").alias("batch_id")
        )
        merge_aggregates = [
            *latest_quote_aggregates(),
            *_idempotent_page_counts(batch_id),
        ]
        run_concurrently(
            warehouse.spark,
            lambda: record_rejected_pages(batch_df, warehouse),
            lambda: warehouse.live_prices.upsert(updates, merge_aggregates),
        )

    return [
        start_foreach_batch(price_pages, write_batch, warehouse, "live_prices", every)
    ]


def _idempotent_page_counts(batch_id: int) -> list[Column]:
    """Return aggregates that sum page counts, unless this batch already wrote the stored row."""
    already_counted = F.max(when(col("batch_id") == batch_id, col("pages")))
    return [
        coalesce(already_counted, F.sum("pages")).alias("pages"),
        lit(batch_id).cast("bigint").alias("batch_id"),
    ]
