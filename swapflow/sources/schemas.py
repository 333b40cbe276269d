"""Schemas of the raw tables. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending nullable `columns` to an optional `base` schema."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def record_columns(raw_schema: StructType) -> list[str]:
    """Return the deduplication key for trades or swaps: every column except `ingested_at`."""
    return [name for name in raw_schema.names if name != "ingested_at"]


# One row per swap of a token against the native coin, from the wallet's perspective.
TRADES_SCHEMA = schema(
    signature=TEXT,
    block_time=TIME,
    signing_wallet=TEXT,
    coin=TEXT,
    slot=BIGINT,
    tx_idx=BIGINT,
    direction=TEXT,
    coin_amount=BIGINT,
    lamports=BIGINT,
    provided_gas_fee=BIGINT,
    provided_gas_limit=BIGINT,
    fee=BIGINT,
    consumed_gas=BIGINT,
    ingested_at=TIME,
)

# One row per swap, from the pool's perspective. The native coin may be on either side, or neither.
SWAPS_SCHEMA = schema(
    signature=TEXT,
    block_time=TIME,
    market_id=TEXT,
    base_coin=TEXT,
    quote_coin=TEXT,
    direction=TEXT,
    base_pool_balance_before=BIGINT,
    base_pool_balance_after=BIGINT,
    quote_pool_balance_before=BIGINT,
    quote_pool_balance_after=BIGINT,
    ingested_at=TIME,
)

# Raw exchange API responses to requests for one-minute SOL/USDT bars.
PRICE_PAGES_SCHEMA = schema(
    page_id=BIGINT, fetched_at=TIME, start_ms=BIGINT, end_ms=BIGINT, body=TEXT
)

# Seed data: the coins known before the first job run.
FIRST_TRADES_SCHEMA = schema(
    coin=TEXT, token_first_trade_time_utc=TIME, token_first_trade_dt=DATE
)

TOKEN_DECIMALS_SCHEMA = schema(coin=TEXT, decimals=INT)

RAW_TABLE_SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "swaps": SWAPS_SCHEMA,
    "price_pages": PRICE_PAGES_SCHEMA,
    "first_trades": FIRST_TRADES_SCHEMA,
    "token_decimals": TOKEN_DECIMALS_SCHEMA,
}

TRADE_COLUMNS = record_columns(TRADES_SCHEMA)
