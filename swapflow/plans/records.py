"""Deduplicate raw records and normalize swaps to token and native sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, xxhash64
from pyspark.sql.types import StructType

from swapflow.functions.amounts import (
    BUY,
    NATIVE_MINT,
    SELL,
    has_direction,
    is_buy,
    is_sell,
)
from swapflow.functions.columns import digest
from swapflow.functions.times import (
    MINUTE,
    block_date,
    date_of,
    floor_time,
    to_moscow_time,
    format_timestamp,
)
from swapflow.operators.copies import deduplicate
from swapflow.sources.schemas import TRADES_SCHEMA, record_columns

BALANCE_COLUMNS = ["native_before", "native_after", "token_before", "token_after"]
RECORD_KEY = ["transaction_hash", "record_hash"]


def ingestion_aggregates() -> list[Column]:
    """Return aggregates for a record's row count and its first and last ingestion times."""
    return [
        count("*").alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate raw trades or swaps, returning each full record with its `ingestion_aggregates`.

    Rows that differ only in `ingested_at` are duplicates.
    """
    record = struct(*record_columns(df.schema)).alias("record")
    return (
        df.groupBy(record)
        .agg(*ingestion_aggregates())
        .select("record.*", "*")
        .drop("record")
    )


def record_key(schema: StructType) -> list[Column]:
    """Build a 128-bit surrogate key from a hash of the signature and a hash of all record columns.

    Signatures and mints are long, so a job that only needs record identity can shuffle this key and
    the few columns it uses, a fraction of the full row.
    """
    hashes = xxhash64("signature"), digest(*record_columns(schema))
    return [value.alias(name) for value, name in zip(hashes, RECORD_KEY)]


def project_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Project raw trades to their `record_key` and `columns`, so that only duplicates are equal.

    `columns` must be trade columns or be derived from them.
    """
    return trades.select(*record_key(TRADES_SCHEMA), *columns)


def distinct_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trades by `record_key` and return only `columns`."""
    return deduplicate(project_trades(trades, *columns)).drop(*RECORD_KEY)


def is_complete_trade() -> Column:
    """Check whether a trade has a valid direction and both amounts."""
    return has_direction() & isnotnull("coin_amount") & isnotnull("lamports")


def orient_swaps(swaps: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map each raw swap's base and quote sides to token and native sides.

    If neither side is native, the base coin is treated as the token. Such a swap has a null
    direction, so it counts toward the coin's first-trade time but never matches a trade.
    """
    base_is_native = col("base_coin") == NATIVE_MINT

    def native_side(field: str) -> Column:
        return when(base_is_native, col(f"base_{field}")).otherwise(
            col(f"quote_{field}")
        )

    def token_side(field: str) -> Column:
        return when(base_is_native, col(f"quote_{field}")).otherwise(
            col(f"base_{field}")
        )

    direction = (
        when(base_is_native & is_buy(), SELL)
        .when(base_is_native & is_sell(), BUY)
        .when((col("quote_coin") == NATIVE_MINT) & has_direction(), col("direction"))
    )
    return swaps.select(
        "signature",
        "block_time",
        "market_id",
        token_side("coin").alias("coin"),
        direction.alias("direction"),
        native_side("pool_balance_before").alias("native_before"),
        native_side("pool_balance_after").alias("native_after"),
        token_side("pool_balance_before").alias("token_before"),
        token_side("pool_balance_after").alias("token_after"),
        *passthrough_columns,
    )


def normalize_swaps(swaps: DataFrame) -> DataFrame:
    """Apply `orient_swaps` and deduplicate the result."""
    return deduplicate(orient_swaps(swaps))


def transaction_times(trades: DataFrame) -> DataFrame:
    """Derive each transaction's date, minute, GMT+3 time and formatted timestamps."""
    moscow_time = to_moscow_time("block_time")
    return (
        trades.select("signature", "block_time")
        .distinct()
        .select(
            "signature",
            "block_time",
            block_date(),
            floor_time("block_time", MINUTE).alias("minute_utc"),
            moscow_time.alias("block_time_gtm3"),
            date_of(moscow_time).alias("block_date_gtm3"),
            format_timestamp("block_time").alias("time_utc_text"),
            format_timestamp(moscow_time).alias("time_gtm3_text"),
        )
    )
