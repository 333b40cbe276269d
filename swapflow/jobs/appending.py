"""Incremental appends to the enriched table, shared by the five-minute job and the stream."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swapflow.functions.times import dates_between, in_period
from swapflow.plans.enriched import trade_id
from swapflow.storage.warehouse import Warehouse


def read_enriched_between(
    warehouse: Warehouse, start: datetime | None, end: datetime
) -> DataFrame:
    """Read the enriched rows in `[start, end)`, scanning only the relevant date partitions."""
    dates = start and dates_between(start, end)
    return warehouse.enriched.read(dates).where(in_period("block_time_utc", start, end))


def append_missing(
    warehouse: Warehouse, df: DataFrame, start: datetime | None, end: datetime
) -> None:
    """Append the enriched rows in `df` that are not yet stored for the period.

    IDs are deterministic, so a retry completes a partial append. A trade is never stored both with
    and without a matched swap: the first version written is kept until a late merge replaces it.
    """
    stored = read_enriched_between(warehouse, start, end).select(
        "transaction_id", trade_id()
    )
    if stored.isEmpty():
        warehouse.enriched.append(df, grouped=True)
        return
    stored_id = col("stored_id")
    stored_trade_id = col("stored_trade")
    either_unmatched = col("market_id").isNull() | (stored_id == stored_trade_id)
    already_stored = (stored_trade_id == trade_id()) & (
        (stored_id == df.transaction_id) | either_unmatched
    )
    missing = df.join(
        stored.toDF("stored_id", "stored_trade"), already_stored, "left_anti"
    )
    warehouse.enriched.append(missing)
