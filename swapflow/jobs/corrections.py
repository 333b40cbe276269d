"""Apply late-arriving rows and prices to the stored enriched table."""

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from swapflow.functions.columns import digest
from swapflow.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    block_date,
    date_of,
    floor_time,
    in_period,
    is_late,
    to_naive_utc,
)
from swapflow.jobs.dictionary import correct_coins, read_first_trade_times
from swapflow.jobs.prices import load_prices
from swapflow.jobs.validation import require_unique_ids
from swapflow.operators.lookup import Dimension
from swapflow.plans.enriched import enrich
from swapflow.plans.first_trades import FIRST_DATE, FIRST_TIME, launches
from swapflow.plans.metrics import usdt_columns
from swapflow.plans.prices import price_lookup
from swapflow.session import run_concurrently
from swapflow.sources.tables import Sources
from swapflow.storage.scratch import materialize, scratch_scope
from swapflow.storage.warehouse import ENRICHMENT_STREAM, Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def merge_late_rows(
    sources: Sources, warehouse: Warehouse, landed_since: datetime | None = None
) -> list[date]:
    """Merge late-arriving rows and rows staged by the stream, and return the changed dates.

    A late row can add a trade, supply its swap, or create or invalidate a sandwich, but only at its
    own `block_time`. Rows at those timestamps are re-enriched and replace the stored rows. Other
    dates are read only if a swap changed a new coin's first trade time. Pass the previous merge
    time as `landed_since` to process only rows ingested or staged since then.
    """
    since = landed_since and to_naive_utc(landed_since)
    table = warehouse.enriched
    staged = warehouse.set_aside(ENRICHMENT_STREAM).read()
    late = sources.where(is_late() & in_period("ingested_at", since, None))
    pending = _with_staged_rows(
        late, staged.where(in_period("set_aside_at", since, None))
    )
    block_times = pending.trades.select("block_time").union(
        pending.swaps.select("block_time")
    )
    timestamps = Dimension(block_times.distinct(), "block_time")
    dates = table.partitions_of(timestamps.rows.select(block_date()))
    if dates:
        run_concurrently(
            warehouse.spark,
            lambda: load_prices(sources.price_pages, warehouse),
            lambda: _correct_dictionary(pending, warehouse),
        )
    first_trades_changed = not warehouse.moved_coins.is_empty()
    if not dates and not first_trades_changed:
        return []

    period = (dates[0], dates[-1] + DAY) if dates else (EPOCH, EPOCH)
    period_sources = _with_staged_rows(sources, staged).between(*period)
    recomputed, first_trades = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _enrich_at_timestamps(timestamps, period_sources, warehouse)
        ),
        lambda: _first_trade_lookup(warehouse.moved_coins.read(), warehouse),
    )
    stored = table.read(None if first_trades_changed else dates)
    with_block_time = stored.withColumn("block_time", col("block_time_utc"))
    retained = _with_first_trades(
        timestamps.attach_to(with_block_time, "left_anti"), first_trades
    )

    # A stored row can only be superseded by a new row, so a one-way diff is sufficient.
    diff_dates = _changed_row_dates(recomputed, table.read(dates))
    changed_dates = diff_dates.unionByName(
        retained.where("moved").select("block_date_utc")
    )
    merged = retained.select(*recomputed.columns).union(recomputed)
    rewritten_dates = _rewrite(
        warehouse, merged, changed_dates, lookups=[timestamps, first_trades]
    )
    warehouse.moved_coins.clear()
    return rewritten_dates


@scratch_scope()
def reprice(price_pages: DataFrame, warehouse: Warehouse) -> list[date]:
    """Load price pages and update stored trades to their minute's current price, even if null.

    Reads only the dates on which any load has changed a price since the last call. Uses only the
    published columns, and returns the dates that changed.
    """
    load_prices(price_pages, warehouse)
    if not (dates := warehouse.enriched.partitions_of(warehouse.repriced_dates.read())):
        return []
    prices = price_lookup(
        warehouse.prices.read().where(date_of("minute_utc").isin(dates))
    )
    stored = warehouse.enriched.read(dates).withColumnRenamed(
        "sol_price", "stored_price"
    )
    with_minute = stored.withColumn("minute_utc", floor_time("block_time_utc", MINUTE))
    repriced = prices.attach_to(with_minute).withColumns(usdt_columns())
    changed = repriced.where(~col("sol_price").eqNullSafe(col("stored_price")))
    rewritten_dates = _rewrite(warehouse, repriced, changed, lookups=[prices])
    warehouse.repriced_dates.clear()
    return rewritten_dates


def _with_staged_rows(sources: Sources, staged: DataFrame) -> Sources:
    """Union staged rows into `sources`. Rows already present simply become duplicates."""

    def union_staged(raw: DataFrame, table_name: str) -> DataFrame:
        table_rows = staged.where(col("source_table") == table_name).select(
            "*", block_date()
        )
        return raw.union(table_rows.to(raw.schema))

    trades = union_staged(sources.trades, "trades")
    swaps = union_staged(sources.swaps, "swaps")
    return replace(sources, trades=trades, swaps=swaps)


def _correct_dictionary(pending: Sources, warehouse: Warehouse) -> None:
    """Update the dictionary, first recording coins with possibly stale trades so retries find them.

    These include coins that a later run registered from a late swap, since rows written before
    that run lack the coin's first trade.
    """
    observed = materialize(launches(pending.swaps, pending.first_trades))
    entries = warehouse.dictionary.read().select(
        "coin", col(FIRST_TIME).alias("stored"), "registered_at"
    )
    is_up_to_date = (col("stored") < col(FIRST_TIME)) | (
        (col("stored") == col(FIRST_TIME)) & col("registered_at").isNull()
    )
    joined = observed.join(entries, "coin", "left")
    warehouse.moved_coins.add(joined.where(~is_up_to_date.eqNullSafe(True)))
    correct_coins(warehouse, pending.first_trades, observed)


def _enrich_at_timestamps(
    timestamps: Dimension, sources: Sources, warehouse: Warehouse
) -> DataFrame:
    trades = timestamps.attach_to(sources.trades, "left_semi")
    swaps = timestamps.attach_to(sources.swaps, "left_semi")
    return enrich(
        trades, swaps, warehouse.prices.read(), read_first_trade_times(warehouse)
    )


def _first_trade_lookup(coins: DataFrame, warehouse: Warehouse) -> Dimension:
    current = read_first_trade_times(warehouse).join(coins, "coin", "left_semi")
    return Dimension(current.select("coin", col(FIRST_TIME).alias("current")), "coin")


def _with_first_trades(enriched: DataFrame, first_trades: Dimension) -> DataFrame:
    """Apply each coin's `current` first trade time, if any, and flag changed rows as `moved`."""
    first_time = coalesce("current", FIRST_TIME)
    return first_trades.attach_to(enriched).withColumns(
        {
            "moved": ~first_time.eqNullSafe(col(FIRST_TIME)),
            FIRST_TIME: first_time,
            FIRST_DATE: date_of(first_time),
        }
    )


def _changed_row_dates(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the date of each recomputed row that is new or differs from its stored version.

    The ID determines everything derived from the trade and its swap, so few columns are compared.
    """
    row_hash = digest(
        "sol_price", FIRST_TIME, "mev_transactio_flg", "mev_victim_flg", "mev_type"
    )
    join_keys = ["block_date_utc", "transaction_id", row_hash.alias("content")]
    new = recomputed.select(*join_keys)
    old = stored.select(*join_keys)
    return new.join(old, new.columns, "left_anti").select("block_date_utc")


def _rewrite(
    warehouse: Warehouse,
    enriched: DataFrame,
    changed: DataFrame,
    lookups: list[Dimension],
) -> list[date]:
    """Overwrite the date partitions in `changed` with rows from `enriched`, and return the dates.

    Stored rows are read grouped by date, which is preserved if all `lookups` were broadcast.
    """
    dates = warehouse.enriched.partitions_of(changed)
    if dates:
        grouped = all(lookup.is_small for lookup in lookups)
        partition_rows = enriched.where(col("block_date_utc").isin(dates))
        warehouse.enriched.replace_partitions(partition_rows, grouped)
        require_unique_ids(warehouse.enriched.read(dates))
    log.info("Rewrote %d dates of the enriched table", len(dates))
    return dates
