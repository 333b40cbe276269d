"""Run the five-minute incremental job for a single run time, or catch up on all due runs.

Neither entry point waits for a scheduled time. An external scheduler can call them at any time.
"""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swapflow.functions.times import (
    DAY,
    EPOCH,
    RUN_DELAY,
    SLICE,
    in_period,
    is_late,
    to_naive_utc,
    scheduled_run_time,
    timestamp_literal,
)
from swapflow.jobs.appending import append_missing
from swapflow.jobs.lookups import update_lookups
from swapflow.plans.enriched import enrich
from swapflow.plans.first_trades import first_swaps, replay_registrations
from swapflow.sources.tables import Sources
from swapflow.storage.scratch import scratch_scope
from swapflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def due_slice(clock: datetime) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of the slice processed by the run at `clock`."""
    start = to_naive_utc(clock).replace(second=0, microsecond=0) - RUN_DELAY
    return start, start + SLICE


@scratch_scope()
def run_slice(sources: Sources, warehouse: Warehouse, clock: datetime) -> None:
    """Register the date's new coins, then enrich and append the slice due at `clock`.

    The run reads only rows ingested by `clock`, so it can be replayed at any later time.
    """
    clock = to_naive_utc(clock)
    start, end = due_slice(clock)
    ingested = sources.where(col("ingested_at") <= timestamp_literal(clock))

    daily_swaps = ingested.between(start.date(), start.date() + DAY).swaps
    new_coins = first_swaps(daily_swaps).withColumn(
        "registered_at", timestamp_literal(clock)
    )
    batch = ingested.between(start, end)
    coins = update_lookups(batch, warehouse, new_coins)

    prices = warehouse.prices.read().where(in_period("minute_utc", start, end))
    enriched = enrich(batch.trades, batch.swaps, prices, lambda: coins)
    append_missing(warehouse, enriched, start, end)
    log.info("Enriched the slice from %s to %s", start, end)


@scratch_scope()
def run_due_slices(
    sources: Sources,
    warehouse: Warehouse,
    clock: datetime,
    first_date: date | None = None,
) -> None:
    """Execute every run that was due by `clock` and is not recorded as complete.

    All due runs are processed in a single pass, each using the data available as of its scheduled
    start. Progress is recorded last and the preceding writes are idempotent, so an interruption at
    any point neither drops nor duplicates rows. If no progress has been recorded yet, processing
    starts from `first_date` if given, such as the last date of a backfill, or otherwise from the
    oldest rows.
    """
    clock = to_naive_utc(clock)
    last_run = clock - (clock - EPOCH) % SLICE
    _, end = due_slice(last_run)
    high_water_mark = done_until(warehouse)
    start = high_water_mark or (first_date and datetime.combine(first_date, time.min))
    if start is not None and start >= end:
        log.info("No slice is due at %s", clock)
        return

    swaps = unseen_swaps(sources, start, last_run, resumes=high_water_mark is not None)
    batch = sources.between(start, end).where(~is_late())
    coins = update_lookups(batch, warehouse, replay_registrations(swaps))

    prices = warehouse.prices.read().where(in_period("minute_utc", start, end))
    enriched = enrich(
        batch.trades, batch.swaps, prices, lambda: coins, known_at=scheduled_run_time()
    )
    append_missing(warehouse, enriched, start, end)

    _record_progress(warehouse, end)
    log.info("Enriched all slices up to %s", end)


def unseen_swaps(
    sources: Sources, start: datetime | None, last_run: datetime, resumes: bool
) -> DataFrame:
    """Return the swaps to scan for new coins when processing the slices from `start` onward.

    A run scans all ingested swaps for its date. If it `resumes` after another run for the same
    date, swaps ingested by the start of that run are skipped as already processed.
    """
    last_start, _ = due_slice(last_run)
    predicate = col("ingested_at") <= timestamp_literal(last_run)
    if resumes and start.time() != time.min:
        is_unprocessed = col("ingested_at") > timestamp_literal(
            start - SLICE + RUN_DELAY
        )
        if last_start.date() > start.date():
            is_unprocessed |= in_period("block_time", start.date() + DAY, None)
        predicate &= is_unprocessed
    return sources.between(start and start.date(), last_start.date() + DAY).swaps.where(
        predicate
    )


def done_until(warehouse: Warehouse) -> datetime | None:
    """Return the end of the last slice completed by a scheduled run, or None if there is none."""
    table = warehouse.progress
    recent_progress = table.read(table.stored_partitions()[-2:])
    return max((row.done_until for row in recent_progress.collect()), default=None)


def _record_progress(warehouse: Warehouse, end: datetime) -> None:
    columns = timestamp_literal(end).alias("done_until"), lit(end.date()).alias(
        "done_date"
    )
    progress = warehouse.spark.range(1, numPartitions=1).select(*columns)
    warehouse.progress.replace_partitions(progress, grouped=True)
