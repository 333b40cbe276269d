"""Reconcile the stored enriched table against its current sources without modifying it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from swapflow.functions.amounts import to_exact_decimal, total
from swapflow.functions.columns import digest
from swapflow.functions.times import date_of, date_overlaps_period
from swapflow.jobs.backfill import build_enriched_from_sources
from swapflow.operators.lookup import Dimension
from swapflow.plans.enriched import ENRICHED_SCHEMA
from swapflow.sources.tables import Sources
from swapflow.storage.scratch import materialize
from swapflow.storage.warehouse import Warehouse

_COMPARED_COLUMNS = [name for name in ENRICHED_SCHEMA.names if name != "transaction_id"]


def reconcile(
    sources: Sources,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Diff the stored table against a fresh backfill, optionally from `start` up to `end`."""
    stored = warehouse.enriched.read().where(date_overlaps_period(start, end))
    return materialize(
        find_differences(
            stored, materialize(build_enriched_from_sources(sources, start, end))
        )
    )


def dates_to_rebuild(diff: DataFrame) -> list[date]:
    """Return the sorted, distinct dates in the output of `find_differences`."""
    return sorted(
        day for (day,) in diff.select("block_date_utc").distinct().dropna().collect()
    )


def find_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return transactions whose rows or row counts differ in two enriched tables, ignoring IDs.

    `kind` is `missing` (from `stored`), `surplus` or `different`. For `different` transactions,
    `differing_columns` lists the columns with a value that appears on only one side. Only row
    hashes are shuffled, plus per-column hashes for the transactions that differ.
    """
    transaction = struct("signature", "block_time_utc").alias("transaction")
    combined = stored.select(
        transaction, lit(True).alias("is_stored"), *_COMPARED_COLUMNS
    ).union(expected.select(transaction, lit(False), *_COMPARED_COLUMNS))
    mismatches = materialize(_mismatched_transactions(combined))
    is_different = col("kind") == "different"
    differing_keys = Dimension(
        mismatches.where(is_different).select("transaction"), "transaction"
    )
    column_diffs = _mismatched_columns(differing_keys.attach_to(combined, "left_semi"))
    return mismatches.join(column_diffs, "transaction", "left").select(
        "transaction.*",
        date_of("transaction.block_time_utc").alias("block_date_utc"),
        "kind",
        "stored_rows",
        "expected_rows",
        when(is_different, concat_ws(",", "names")).alias("differing_columns"),
    )


def _mismatched_transactions(combined: DataFrame) -> DataFrame:
    def build_aggs(prefix: str, condition: Column) -> list[Column]:
        checksum = total(to_exact_decimal(digest(*_COMPARED_COLUMNS)), where=condition)
        return [
            count_if(condition).alias(f"{prefix}_rows"),
            checksum.alias(f"{prefix}_content"),
        ]

    kind = when(col("stored_rows") == 0, "missing").when(
        col("expected_rows") == 0, "surplus"
    )
    return (
        combined.groupBy("transaction")
        .agg(
            *build_aggs("stored", col("is_stored")),
            *build_aggs("expected", ~col("is_stored")),
        )
        .where("stored_rows != expected_rows OR stored_content != expected_content")
        .select("transaction", "stored_rows", "expected_rows")
        .withColumn("kind", kind.otherwise("different"))
    )


def _mismatched_columns(combined: DataFrame) -> DataFrame:
    column_hashes = posexplode(array(*map(digest, _COMPARED_COLUMNS))).alias(
        "place", "value"
    )
    return (
        combined.select("transaction", "is_stored", column_hashes)
        .groupBy("transaction", "place", "value")
        .agg((F.min("is_stored") == F.max("is_stored")).alias("on_one_side"))
        .where("on_one_side")
        .groupBy("transaction")
        .agg(
            sort_array(collect_set(lit(_COMPARED_COLUMNS)[col("place")])).alias("names")
        )
    )
