"""Streaming jobs for trade matching, sandwich alerts and full enrichment."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from swapflow.functions.times import MINUTE, block_date, dates_between, in_period
from swapflow.jobs.appending import append_missing
from swapflow.jobs.dictionary import register_coins
from swapflow.plans.enriched import enrich
from swapflow.plans.first_trades import FIRST_TIME, first_swaps
from swapflow.plans.matching import match_trades
from swapflow.plans.sandwiches import sandwich_alerts
from swapflow.storage.table import Table
from swapflow.storage.warehouse import ENRICHMENT_STREAM, Warehouse
from swapflow.streaming.closing import ClosedBatch, SliceStream

MATCHING_STREAM = "matching"
ALERT_STREAM = "alerts"


@dataclass(frozen=True)
class Feeds:
    """The raw trade and swap streams, and how far out of ingestion order their rows may arrive."""

    trades: DataFrame
    swaps: DataFrame
    disorder: timedelta = timedelta(0)


def start_matching(
    feeds: Feeds, warehouse: Warehouse, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Append each finalized trade to `warehouse.matched_trades`, with its matching swaps if any."""

    def write_batch(trades: DataFrame, swaps: DataFrame, batch: ClosedBatch) -> None:
        _append(warehouse.matched_trades, match_trades(trades, swaps), batch)

    return _start_slice_stream(MATCHING_STREAM, feeds, write_batch, warehouse, every)


def start_sandwich_alerts(
    feeds: Feeds, warehouse: Warehouse, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Append one alert per sandwich to `warehouse.sandwich_alerts` once its slice is complete."""

    def write_batch(trades: DataFrame, swaps: DataFrame, batch: ClosedBatch) -> None:
        alerts = match_trades(trades, swaps, then=sandwich_alerts)
        _append(warehouse.sandwich_alerts, alerts, batch)

    return _start_slice_stream(ALERT_STREAM, feeds, write_batch, warehouse, every)


def start_enrichment(
    feeds: Feeds,
    first_trades: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Register new coins and append enriched trades to `warehouse.enriched`.

    Prices come from `warehouse.prices`, which `load_prices` populates. It is re-read for every
    micro-batch, so later loads take effect without a restart. A new coin's first swap is attached
    only to trades at or after it, which makes the output independent of batch boundaries.
    """

    def write_batch(trades: DataFrame, swaps: DataFrame, batch: ClosedBatch) -> None:
        start, end = batch.start, batch.end
        observed_coins = first_swaps(swaps).withColumn("registered_at", col(FIRST_TIME))
        resolve_coins = partial(
            register_coins, warehouse, first_trades, observed_coins, trades
        )
        prices = warehouse.prices.read().where(
            in_period("minute_utc", start - MINUTE, end)
        )
        enriched = enrich(
            trades, swaps, prices, resolve_coins, known_at=col("block_time")
        )
        append_missing(warehouse, enriched, start, end)

    return _start_slice_stream(ENRICHMENT_STREAM, feeds, write_batch, warehouse, every)


def _start_slice_stream(
    stream_name: str,
    feeds: Feeds,
    write_batch: Callable[[DataFrame, DataFrame, ClosedBatch], None],
    warehouse: Warehouse,
    every: timedelta | None,
) -> list[StreamingQuery]:
    """Call `write_batch` with the trades and swaps of the slices that each micro-batch closes."""
    streams = {"trades": feeds.trades, "swaps": feeds.swaps}

    def split_and_write(batch: ClosedBatch) -> None:
        feed_dfs = [
            batch.rows.where(isnotnull(feed)).select(f"{feed}.*") for feed in streams
        ]
        write_batch(*feed_dfs, batch)

    event_time = coalesce("trades.block_time", "swaps.block_time")
    return [
        SliceStream(stream_name, streams, warehouse, feeds.disorder).start(
            split_and_write, event_time, every
        )
    ]


def _append(table: Table, df: DataFrame, batch: ClosedBatch) -> None:
    dates = dates_between(batch.start, batch.end)
    table.append_batch(
        df.select("*", block_date()), batch.batch_id, dates, grouped=True
    )
