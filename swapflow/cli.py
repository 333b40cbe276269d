"""Command-line interface with one subcommand per job, plus one to run any query by name.

Each command is a function that takes the Spark session followed by its options, which are looked
up in `OPTIONS` by parameter name.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from swapflow.catalog import discover_queries
from swapflow.jobs import backfill, compaction, corrections, reconciliation, slices
from swapflow.jobs.prices import load_prices
from swapflow.jobs.validation import INTEGRITY_CHECKS, check_enriched
from swapflow.session import build_session
from swapflow.sources.feeds import read_feed
from swapflow.sources.schemas import RAW_TABLE_SCHEMAS
from swapflow.sources.tables import (
    Sources,
    read_first_trades,
    read_page_files,
    read_price_pages,
)
from swapflow.storage.warehouse import ENRICHMENT_STREAM, Warehouse
from swapflow.streaming import enrichment, upserts, volume
from swapflow.streaming.closing import close_due_slices
from swapflow.streaming.progress import logged_progress
from swapflow.streaming.sinks import await_all

SLICE_STREAMS = {
    "enrich": ENRICHMENT_STREAM,
    "match": enrichment.MATCHING_STREAM,
    "alerts": enrichment.ALERT_STREAM,
    "volume": volume.VOLUME_STREAM,
}
STREAMS = [*SLICE_STREAMS, "new-coins", "pool-states", "prices"]


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the list below",
    },
    "job": {"choices": STREAMS},
    "stream": {"choices": list(SLICE_STREAMS)},
    "--source": {
        "required": True,
        "help": "folder with one <table>.parquet per raw table",
    },
    "--target": {"required": True, "help": "folder of the warehouse"},
    "--feeds": {
        "required": True,
        "help": "folder with the feeds trades, swaps and price_pages",
    },
    "--pages": {
        "required": True,
        "help": "folder with one answer of the exchange per file",
    },
    "--output": {
        "help": "new Parquet folder for the result; by default a few rows are printed"
    },
    "--store-in": {
        "help": "warehouse for what the query stores; by default that is discarded"
    },
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a UTC date, like 2025-02-20",
    },
    "--start": {"type": date.fromisoformat, "help": "the first UTC date"},
    "--end": {"type": date.fromisoformat, "help": "the UTC date after the last"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the run; by default now",
    },
    "--landed-since": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the previous merge",
    },
    "--every": {
        "type": _parse_seconds,
        "help": "seconds between batches; by default catch up and stop",
    },
    "--disorder": {
        "type": _parse_seconds,
        "default": "0",
        "help": "seconds a feed may be out of order",
    },
    "--files-per-batch": {"type": int, "help": "most files of a feed in one batch"},
}


def _backfill(
    spark: SparkSession, source: str, target: str, start: date | None, end: date | None
) -> None:
    """Backfill the enriched table for the full history or a date range."""
    backfill.backfill(
        Sources.from_folder(spark, source), Warehouse(spark, target), start, end
    )


def _run_slice(
    spark: SparkSession, source: str, target: str, clock: datetime | None
) -> None:
    """Run one five-minute batch: register new coins, enrich the due slice and append it."""
    clock = clock or datetime.now(timezone.utc)
    sources = Sources.from_folder(
        spark, source, since=slices.due_slice(clock)[0].date()
    )
    slices.run_slice(sources, Warehouse(spark, target), clock)


def _run_due(
    spark: SparkSession,
    source: str,
    target: str,
    clock: datetime | None,
    start: date | None,
) -> None:
    """Run all five-minute batches due since the last checkpoint, or --start if there is none."""
    warehouse = Warehouse(spark, target)
    clock = clock or datetime.now(timezone.utc)
    checkpoint = slices.done_until(warehouse)
    sources = Sources.from_folder(
        spark, source, since=checkpoint.date() if checkpoint else start
    )
    slices.run_due_slices(sources, warehouse, clock, first_date=start)


def _merge_late(
    spark: SparkSession, source: str, target: str, landed_since: datetime | None
) -> None:
    """Merge late trades and swaps missed by batch or streaming runs into the enriched table."""
    sources = Sources.from_folder(spark, source)
    corrections.merge_late_rows(sources, Warehouse(spark, target), landed_since)


def _rebuild_date(spark: SparkSession, source: str, target: str, day: date) -> None:
    """Recompute one date partition of the enriched table from the sources."""
    backfill.rebuild_date(
        Sources.from_folder(spark, source), Warehouse(spark, target), day
    )


def _reprice(spark: SparkSession, source: str, target: str) -> None:
    """Reprice stored trades affected by new or revised prices."""
    corrections.reprice(read_price_pages(spark, source), Warehouse(spark, target))


def _compact(spark: SparkSession, target: str, day: date) -> None:
    """Compact the small files appended for a date into a few large files."""
    compaction.compact_date(Warehouse(spark, target), day)
    compaction.compact_other_tables(Warehouse(spark, target), day)


def _reconcile(
    spark: SparkSession,
    source: str,
    target: str,
    start: date | None,
    end: date | None,
    output: str | None,
) -> None:
    """List the transactions that do not reconcile with the sources, and the dates to rebuild."""
    sources = Sources.from_folder(spark, source)
    mismatches = reconciliation.reconcile(sources, Warehouse(spark, target), start, end)
    _write_or_show(mismatches, output)
    print("Dates to rebuild:", *reconciliation.dates_to_rebuild(mismatches) or ["none"])


def _load_page_files(spark: SparkSession, pages: str, target: str) -> None:
    """Load price pages that were saved as plain JSON files into the price table."""
    load_prices(read_page_files(spark, pages), Warehouse(spark, target))


def _check(spark: SparkSession, target: str) -> None:
    """Run data quality checks on the enriched table and fail on integrity violations."""
    checks = check_enriched(Warehouse(spark, target).enriched).collect()
    for check in checks:
        print(f"{check.check_name:<16} {check.violations} of {check.checked} rows fail")
    if failed := INTEGRITY_CHECKS & {
        check.check_name for check in checks if not check.passed
    }:
        raise SystemExit(f"The enriched table is broken: {', '.join(sorted(failed))}")


def _stream(
    spark: SparkSession,
    job: str,
    feeds: str,
    source: str,
    target: str,
    every: timedelta | None,
    disorder: timedelta,
    files_per_batch: int | None,
) -> None:
    """Run a streaming job on the feeds, reading the listed coins from the source directory."""

    def read_stream(table: str) -> DataFrame:
        return read_feed(
            spark, f"{feeds}/{table}", RAW_TABLE_SCHEMAS[table], files_per_batch
        )

    def build_feeds() -> enrichment.Feeds:
        return enrichment.Feeds(read_stream("trades"), read_stream("swaps"), disorder)

    warehouse = Warehouse(spark, target)
    listed_coins = read_first_trades(spark, source)
    job_starters = {
        "enrich": lambda: enrichment.start_enrichment(
            build_feeds(), listed_coins, warehouse, every
        ),
        "match": lambda: enrichment.start_matching(build_feeds(), warehouse, every),
        "alerts": lambda: enrichment.start_sandwich_alerts(
            build_feeds(), warehouse, every
        ),
        "volume": lambda: volume.start_token_volume(
            read_stream("trades"), warehouse, every, disorder
        ),
        "new-coins": lambda: upserts.start_new_coins(
            read_stream("swaps"), listed_coins, warehouse, every
        ),
        "pool-states": lambda: upserts.start_pool_states(
            read_stream("swaps"), warehouse, every
        ),
        "prices": lambda: upserts.start_live_prices(
            read_stream("price_pages"), warehouse, every
        ),
    }
    with logged_progress(spark):
        await_all(job_starters[job]())
    if live_table := {
        "new-coins": warehouse.new_coins,
        "pool-states": warehouse.pool_states,
    }.get(job):
        live_table.settle()


def _close_slices(
    spark: SparkSession, stream: str, target: str, clock: datetime | None
) -> None:
    """Signal a stream to close the slices that are due at --clock, even if its feeds are idle."""
    clock = clock or datetime.now(timezone.utc)
    close_due_slices(Warehouse(spark, target), SLICE_STREAMS[stream], clock)


def _query(
    spark: SparkSession,
    name: str,
    source: str,
    output: str | None,
    store_in: str | None,
) -> None:
    """Run a query by name."""
    query = discover_queries()[name]
    if store_in and "target" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} stores nothing; use --output to keep its result.")
    _write_or_show(
        query(spark, source, target=store_in) if store_in else query(spark, source),
        output,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


COMMANDS: dict[str, Callable[..., None]] = {
    "backfill": _backfill,
    "run-slice": _run_slice,
    "run-due": _run_due,
    "merge-late": _merge_late,
    "rebuild-date": _rebuild_date,
    "reprice": _reprice,
    "compact": _compact,
    "load-page-files": _load_page_files,
    "check": _check,
    "reconcile": _reconcile,
    "stream": _stream,
    "close-slices": _close_slices,
    "query": _query,
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "swapflow", description="Enrich and analyse on-chain swaps."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _session, *parameters = inspect.signature(handler).parameters
        for parameter in parameters:
            option = (
                parameter
                if parameter in OPTIONS
                else f"--{parameter.replace('_', '-')}"
            )
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:<28}{_docstring_summary(query)}"
        for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default the process arguments) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swapflow").setLevel(logging.INFO)
    COMMANDS[options.pop("command")](build_session(), **options)
