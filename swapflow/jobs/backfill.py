"""Backfill the enriched table from the sources, or rebuild a single date partition."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.functions.times import DAY, date_overlaps_period
from swapflow.jobs.dictionary import correct_coins
from swapflow.jobs.prices import load_prices
from swapflow.jobs.validation import require_unique_ids
from swapflow.plans.enriched import enrich
from swapflow.plans.first_trades import FIRST_TIME, first_trade_times, launches
from swapflow.plans.prices import minute_prices
from swapflow.session import run_concurrently
from swapflow.sources.tables import Sources
from swapflow.storage.scratch import materialize, scratch_scope
from swapflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def backfill(
    sources: Sources,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Load prices, register all new coins and write every date partition, including late rows.

    A long history can be backfilled in separate `[start, end)` ranges, in any order. Invalid price
    pages go to the rejects table and do not fail the job. Raises `TableIntegrityError` if the
    written IDs are not unique.
    """
    listed_coins = sources.first_trades
    period_sources = sources.between(start, end)
    new_coins, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(launches(sources.swaps, listed_coins)),
        lambda: load_prices(sources.price_pages, warehouse),
    )

    def write_partitions() -> None:
        all_coins = listed_coins.unionByName(new_coins, allowMissingColumns=True)
        first_times = all_coins.groupBy("coin").agg(F.min(FIRST_TIME).alias(FIRST_TIME))
        enriched = enrich(
            period_sources.trades,
            period_sources.swaps,
            warehouse.prices.read(),
            first_times,
        )
        _overwrite_date_partitions(warehouse, enriched, start, end)

    run_concurrently(
        warehouse.spark,
        write_partitions,
        lambda: correct_coins(warehouse, listed_coins, new_coins),
    )


@scratch_scope()
def rebuild_date(sources: Sources, warehouse: Warehouse, day: date) -> None:
    """Recompute one UTC date from the sources and overwrite only that partition.

    First-trade times are recomputed from all swaps, because a late swap from any earlier date can
    change them. If the sources have no trades for the date, the partition is left empty.
    """
    _overwrite_date_partitions(
        warehouse, build_enriched_from_sources(sources, day, day + DAY), day, day + DAY
    )


def build_enriched_from_sources(
    sources: Sources, start: date | None, end: date | None
) -> DataFrame:
    """Compute the rows a backfill would write for a period, without reading warehouse tables."""
    first_times = first_trade_times(sources.swaps, sources.first_trades)
    period_sources = sources.between(start, end)
    return enrich(
        period_sources.trades,
        period_sources.swaps,
        minute_prices(sources.price_pages),
        first_times,
    )


def _overwrite_date_partitions(
    warehouse: Warehouse, df: DataFrame, start: date | None, end: date | None
) -> None:
    partitions = warehouse.enriched.stored_partitions()
    in_range = [
        day
        for day in partitions
        if str(start or date.min) <= day < str(end or date.max)
    ]
    warehouse.enriched.replace_partitions(df, grouped=True, including=in_range)
    require_unique_ids(
        warehouse.enriched.read().where(date_overlaps_period(start, end))
    )
    log.info(
        "Wrote the enriched table from %s until %s",
        start or "its start",
        end or "its end",
    )
