"""Entry points that run each batch job from a source folder to a target folder.

Each runs its job, then reads back and returns the output. Without a `target`, output is written
to a scratch folder that exists for the lifetime of the application.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow.functions.times import scheduled_run_time
from swapflow.jobs.appending import read_enriched_between
from swapflow.jobs.backfill import backfill
from swapflow.jobs.dictionary import append_coins, merge_coins
from swapflow.jobs.prices import load_prices, record_rejected_pages
from swapflow.jobs.quarantine import quarantine_invalid_records
from swapflow.jobs.slices import due_slice, run_due_slices, run_slice
from swapflow.jobs.validation import check_enriched
from swapflow.plans.first_trades import first_swaps, launches
from swapflow.sources.schemas import FIRST_TRADES_SCHEMA
from swapflow.sources.tables import (
    Sources,
    read_first_trades,
    read_price_pages,
    read_swaps,
    read_trades,
)
from swapflow.storage.scratch import materialize
from swapflow.storage.warehouse import Warehouse

EXAMPLE_CLOCK = datetime(2025, 2, 20, 15, 10, 7)


def enrich_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the full history and return the date-partitioned table of enriched trades."""
    warehouse = Warehouse.at(spark, target)
    backfill(Sources.from_folder(spark, source), warehouse)
    return warehouse.enriched.read()


def enrich_slice_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = EXAMPLE_CLOCK,
) -> DataFrame:
    """Execute the five-minute run that starts at `clock` and return its enriched rows."""
    warehouse = Warehouse.at(spark, target)
    run_slice(Sources.from_folder(spark, source), warehouse, clock)
    return read_enriched_between(warehouse, *due_slice(clock))


def enrich_scheduled_runs(
    spark: SparkSession, source: str, target: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Replay the five-minute schedule and return the enriched table, which excludes late rows.

    The history is processed in `num_batches` equal time ranges. The job stops after each and
    resumes from the recorded progress, so a failure loses at most one batch of work.
    """
    sources = Sources.from_folder(spark, source)
    warehouse = Warehouse.at(spark, target)
    first_run, last_run = sources.trades.agg(
        scheduled_run_time(F.min("block_time")), scheduled_run_time(F.max("block_time"))
    ).first()
    if first_run is not None:
        for i in range(1, num_batches + 1):
            run_due_slices(
                sources, warehouse, first_run + (last_run - first_run) * i / num_batches
            )
    return warehouse.enriched.read()


def enriched_table_checks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count violations of each data quality check, backfilling if the enriched table is missing."""
    warehouse = Warehouse.at(spark, target)
    if not warehouse.enriched.exists():
        backfill(Sources.from_folder(spark, source), warehouse)
    return check_enriched(warehouse.enriched)


def price_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load price pages and return one SOL/USDT price per minute with its source page ID."""
    warehouse = Warehouse.at(spark, target)
    load_prices(read_price_pages(spark, source), warehouse)
    return warehouse.prices.read().select("minute_utc", "sol_price", "page_id")


def price_page_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record and return pages that failed or contain invalid bars, with the exchange's error."""
    warehouse = Warehouse.at(spark, target)
    record_rejected_pages(read_price_pages(spark, source), warehouse)
    return warehouse.price_rejects.read().drop("body")


def first_trades_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new coins to the dictionary and return each with its first swap."""
    warehouse = Warehouse.at(spark, target)
    listed = read_first_trades(spark, source)
    known_coins = listed.unionByName(
        warehouse.dictionary.read(), allowMissingColumns=True
    )
    new_coins = materialize(launches(read_swaps(spark, source), known_coins))
    append_coins(warehouse, listed, new_coins)
    return new_coins


def first_trades_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert first swaps into the dictionary and return one row per coin with its merge outcome."""
    warehouse = Warehouse.at(spark, target)
    listed = read_first_trades(spark, source)
    outcomes = merge_coins(warehouse, listed, first_swaps(read_swaps(spark, source)))
    return outcomes.select(*FIRST_TRADES_SCHEMA.names, "outcome", "listed_rows")


def source_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid raw trades and swaps, and return each with its rejection reason."""
    warehouse = Warehouse.at(spark, target)
    return quarantine_invalid_records(
        read_trades(spark, source), read_swaps(spark, source), warehouse
    )
