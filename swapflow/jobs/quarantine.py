"""Validate raw records and quarantine those that cannot be used to compute metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from swapflow.functions.amounts import has_direction, total
from swapflow.jobs.validation import TableIntegrityError
from swapflow.plans.records import deduplicate_with_counts
from swapflow.session import run_concurrently
from swapflow.storage.warehouse import Warehouse

_TRADE_AMOUNTS = ["coin_amount", "lamports"]
_SWAP_BALANCES = [
    "base_pool_balance_before",
    "base_pool_balance_after",
    "quote_pool_balance_before",
    "quote_pool_balance_after",
]


def _rejection_reason(amount_cols: list[str]) -> Column:
    return (
        when(~has_direction(), "bad_direction")
        .when(greatest(*map(isnull, amount_cols)), "missing_value")
        .when(array_contains(array(*amount_cols), 0), "zero_value")
    )


def quarantine_invalid_records(
    trades: DataFrame, swaps: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store each full record as accepted or rejected, and return a report of the rejected ones.

    Records are written to `screened/trades` and `screened/swaps`, partitioned by `verdict`. Trade
    amounts are signed, so only swaps can be rejected for a negative value.
    """
    swap_reason = _rejection_reason(_SWAP_BALANCES).when(
        least(*_SWAP_BALANCES) < 0, "negative_balance"
    )
    rejected_trades, rejected_swaps = run_concurrently(
        warehouse.spark,
        lambda: _validate_and_store(
            trades, "trades", _rejection_reason(_TRADE_AMOUNTS), warehouse
        ),
        lambda: _validate_and_store(swaps, "swaps", swap_reason, warehouse),
    )
    return rejected_trades.union(rejected_swaps)


def _validate_and_store(
    raw: DataFrame, table_name: str, reason: Column, warehouse: Warehouse
) -> DataFrame:
    verdict = when(col("reason").isNull(), "accepted").otherwise("rejected")
    records = (
        deduplicate_with_counts(raw)
        .withColumn("reason", reason)
        .withColumn("verdict", verdict)
    )
    table = warehouse.screened(table_name, records.schema)
    table.replace_partitions(records, grouped=True, including=table.stored_partitions())

    stored = table.read()
    (total_copies,) = stored.agg(total("copies")).first()
    if total_copies != (raw_count := raw.count()):
        raise TableIntegrityError(
            f"{table.path} accounts for {total_copies} of {raw_count} raw rows"
        )
    return stored.where(col("verdict") == "rejected").select(
        lit(table_name).alias("source_table"),
        "signature",
        "block_time",
        "reason",
        "copies",
    )
