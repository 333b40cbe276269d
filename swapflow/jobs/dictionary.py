"""Maintain the dictionary table of coins and their first trades.

The first job to write to the dictionary seeds it with the `listed` coins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from swapflow.functions.times import EPOCH, date_of
from swapflow.operators.lookup import Dimension
from swapflow.plans.first_trades import (
    FIRST_DATE,
    FIRST_TIME,
    first_trade_columns,
    merge_outcomes,
    unlisted,
)
from swapflow.storage.scratch import materialize
from swapflow.storage.warehouse import Warehouse


def append_coins(warehouse: Warehouse, listed: DataFrame, seen: DataFrame) -> None:
    """Append the coins in `seen` that are not in the dictionary. Existing rows are unchanged."""
    table = warehouse.dictionary
    stored = table.read()
    if not table.has_completed_append():
        # Write all listed rows to one partition so a duplicated coin cannot span partitions.
        seed_rows = listed.withColumn(table.partition, lit(EPOCH.date()))
        seen = seed_rows.unionByName(unlisted(seen, listed), allowMissingColumns=True)
    table.append(table.placed(unlisted(seen, stored).to(table.schema)))


def register_coins(
    warehouse: Warehouse, listed: DataFrame, seen: DataFrame, trades: DataFrame
) -> Dimension:
    """Append new coins like `append_coins`, and return entries for coins in `seen` or `trades`.

    The dictionary is scanned once and filtered to those few coins before any shuffle.
    """
    _seed_dictionary(warehouse, listed)
    table = warehouse.dictionary
    value_cols = [FIRST_TIME, "registered_at"]
    required_coins = Dimension(
        seen.select("coin", *value_cols)
        .unionByName(trades.select("coin"), allowMissingColumns=True)
        .groupBy("coin")
        .agg(*[F.min(name).alias(f"seen_{name}") for name in value_cols]),
        "coin",
    )
    is_stored = count(FIRST_TIME) > 0
    coin_lookup = Dimension(
        required_coins.attach_to(table.read().select("coin", *value_cols), "left_semi")
        .unionByName(required_coins.rows, allowMissingColumns=True)
        .groupBy("coin")
        .agg(
            (~is_stored & (count(f"seen_{FIRST_TIME}") > 0)).alias("is_new"),
            *[
                when(is_stored, F.min(c)).otherwise(F.min(f"seen_{c}")).alias(c)
                for c in value_cols
            ],
        ),
        "coin",
    )
    new_coins = coin_lookup.rows.where("is_new").withColumn(
        FIRST_DATE, date_of(FIRST_TIME)
    )
    table.append(table.placed(new_coins), grouped=coin_lookup.is_small)
    return coin_lookup


def correct_coins(warehouse: Warehouse, listed: DataFrame, seen: DataFrame) -> None:
    """Upsert the unlisted coins in `seen`, keeping the earliest time. Other coins are unchanged."""
    if not warehouse.dictionary.exists():
        append_coins(warehouse, listed, seen)
        return
    _seed_dictionary(warehouse, listed)
    earliest = first_trade_columns(F.min(FIRST_TIME))
    updates = seen.to(warehouse.dictionary.schema)
    warehouse.dictionary.upsert(
        updates, [*earliest, F.min("registered_at").alias("registered_at")]
    )


def merge_coins(warehouse: Warehouse, listed: DataFrame, seen: DataFrame) -> DataFrame:
    """Merge the first swaps in `seen` and deduplicate the whole dictionary by coin.

    Returns the `merge_outcomes` of all coins. Only partitions with a new, corrected or duplicated
    coin are rewritten.
    """
    _seed_dictionary(warehouse, listed)
    table = warehouse.dictionary
    extra_aggs = [
        F.min(name).alias(name) for name in ("registered_at", table.partition)
    ]
    merged = materialize(merge_outcomes(seen, table.read(), *extra_aggs))
    table.replace_rows(
        merged.where((col("outcome") != "kept") | (col("listed_rows") > 1))
    )
    return merged


def read_first_trade_times(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored coin with its earliest trade time, to prevent join fan-out."""
    return (
        warehouse.dictionary.read()
        .groupBy("coin")
        .agg(
            F.min(FIRST_TIME).alias(FIRST_TIME),
            F.min("registered_at").alias("registered_at"),
        )
    )


def _seed_dictionary(warehouse: Warehouse, listed: DataFrame) -> None:
    """Seed the dictionary from `listed` unless it is already seeded."""
    if not warehouse.dictionary.has_completed_append():
        append_coins(warehouse, listed, seen=listed.limit(0))
