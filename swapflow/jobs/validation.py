"""Validate the stored enriched table against its data contract."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from swapflow.functions.amounts import has_direction, total
from swapflow.functions.times import date_of
from swapflow.storage.footers import find_schema_mismatches
from swapflow.storage.table import Table

FIRST_PUBLISHED_DATE = date(2025, 2, 14)
# These fail only if the table is corrupt. The other checks measure input completeness.
INTEGRITY_CHECKS = {"id_unique", "partition_date", "start_date", "mev_consistent"}


class TableIntegrityError(RuntimeError):
    """Raised when a stored table fails an integrity check and is unsafe for downstream use."""


def _count_invalid_ids(enriched: DataFrame) -> DataFrame:
    """Return the row `count` for each null or duplicate ID."""
    id_counts = enriched.groupBy("transaction_id").count()
    return id_counts.where(col("transaction_id").isNull() | (col("count") > 1))


def require_unique_ids(enriched: DataFrame) -> None:
    """Raise `TableIntegrityError` unless every `transaction_id` is unique and non-null."""
    (invalid_count,) = _count_invalid_ids(enriched).agg(total("count")).first()
    if invalid_count:
        raise TableIntegrityError(
            f"{invalid_count} rows have a null or repeated transaction_id"
        )


def require_declared_layout(table: Table) -> None:
    """Raise `TableIntegrityError` unless every file has the declared schema and partitioning."""
    files = table.read().inputFiles()
    if not all(f"/{table.partition}=" in file for file in files):
        raise TableIntegrityError(
            f"{table.path} is not partitioned by {table.partition}"
        )
    expected_schema = StructType(
        [field for field in table.schema if field.name != table.partition]
    )
    if mismatches := find_schema_mismatches(table.spark, files, expected_schema):
        raise TableIntegrityError(f"A file of {table.path} {', '.join(mismatches)}")


def _row_rules(first_date: date) -> dict[str, Column]:
    """Return the predicates that every row must satisfy; a null result counts as a violation."""
    leg = col("mev_transactio_flg")
    victim = col("mev_victim_flg")
    is_unflagged = (leg == 0) & (victim == 0) & (col("mev_type") == "")
    has_single_role = ((leg == 1) & (victim == 0)) | ((leg == 0) & (victim == 1))
    return {
        "partition_date": col("block_date_utc") == date_of("block_time_utc"),
        "start_date": col("block_date_utc") >= first_date,
        "mev_consistent": is_unflagged | (has_single_role & has_direction("mev_type")),
        "direction_valid": has_direction(),
        "has_market": col("market_id").isNotNull(),
        "has_price": col("sol_price").isNotNull(),
        "has_slippage": col("slippage_perc").isNotNull(),
        "has_first_trade": col("token_first_trade_time_utc").isNotNull(),
    }


def check_enriched(table: Table, first_date: date = FIRST_PUBLISHED_DATE) -> DataFrame:
    """Run the data quality checks and return one row per check with its violation count.

    Failed checks are only reported. A schema or partitioning mismatch raises
    `TableIntegrityError`, since the counts would be meaningless.
    """
    require_declared_layout(table)
    enriched = table.read()
    rules = _row_rules(first_date)
    invalid_id_count = _count_invalid_ids(enriched).agg(total("count")).scalar()
    return (
        enriched.agg(
            count("*").alias("checked"),
            *[
                count_if(~rule.eqNullSafe(True)).alias(name)
                for name, rule in rules.items()
            ],
        )
        .withColumn("id_unique", invalid_id_count)
        .unpivot("checked", ["id_unique", *rules], "check_name", "violations")
        .select(
            "check_name",
            "checked",
            "violations",
            (col("violations") == 0).alias("passed"),
        )
    )
