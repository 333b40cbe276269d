"""Compact the small files appended to a date partition into a few large files."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from swapflow.functions.amounts import to_exact_decimal
from swapflow.functions.columns import digest
from swapflow.functions.times import DAY
from swapflow.jobs.validation import TableIntegrityError
from swapflow.storage.table import Backlog, Table
from swapflow.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20

log = logging.getLogger(__name__)


def compact_date(warehouse: Warehouse, day: date) -> None:
    """Compact a date partition of the enriched table into target-sized files, sorted by time.

    Rows are first written to a staging copy, which is retained until the new files are written and
    verified. If the job is interrupted, rerun it before anything else writes to the partition; it
    resumes from the staging copy. Raises `TableIntegrityError` on a fingerprint mismatch.
    """
    table = warehouse.enriched
    staging = warehouse.compaction_copy(day)
    stored = table.read([day])
    if staging.is_complete() and stored.exceptAll(staging.read()).isEmpty():
        _restore_from_staging(staging, table, day, _fingerprint(staging.read()))
        return

    staging.clear()
    file_count, total_bytes = table.file_summary(day)
    if file_count <= (target_count := math.ceil(total_bytes / TARGET_FILE_BYTES)):
        return
    remove_staging = staging.begin(
        stored.repartitionByRange(target_count, "block_time_utc", "transaction_id")
    )
    if (expected := _fingerprint(stored)) != _fingerprint(staging.read()):
        remove_staging()
        raise TableIntegrityError(
            f"The copy of {day} differs from the table, which is left as it was"
        )
    _restore_from_staging(staging, table, day, expected)
    remove_staging()
    log.info("Compacted the %d files of %s", file_count, day)


def _restore_from_staging(
    staging: Backlog, table: Table, day: date, expected: Row
) -> None:
    file_count, _ = staging.file_summary()
    table.replace_partitions(staging.read().coalesce(file_count), grouped=True)
    if _fingerprint(table.read([day])) != expected:
        raise TableIntegrityError(
            f"The new files of {day} differ from its rows, kept in {staging.path}"
        )
    staging.clear()


def compact_other_tables(warehouse: Warehouse, day: date) -> None:
    """Compact the other tables' partitions that batch and streaming jobs appended to for `day`."""
    for table in (
        warehouse.matched_trades,
        warehouse.sandwich_alerts,
        warehouse.token_volume,
    ):
        table.compact(day)
    warehouse.dictionary.compact(day - day.weekday() * DAY)
    warehouse.loaded_pages.compact(day.replace(day=1))


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum over all columns."""
    return df.agg(count("*"), F.sum(to_exact_decimal(digest(*df.columns)))).first()
