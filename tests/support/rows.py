"""Builders for raw test rows. All signatures, wallets, mints and prices are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swapflow.functions.amounts import NATIVE_MINT
from swapflow.functions.times import EPOCH, MILLISECOND
from swapflow.sources.schemas import RAW_TABLE_SCHEMAS

NOON = datetime(2025, 2, 20, 12)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def make_trade(signature: str = "sig", **overrides) -> dict:
    """Build a trade: by default, a buy of 2 tokens for 1 SOL at noon, ingested a second later."""
    block_time = overrides.get("block_time", NOON)
    return {
        "signature": signature,
        "block_time": block_time,
        "signing_wallet": "wallet",
        "coin": "coin",
        "slot": 1,
        "tx_idx": 0,
        "direction": "B",
        "coin_amount": 2_000_000,
        "lamports": -1_000_000_000,
        "provided_gas_fee": 1000,
        "provided_gas_limit": 200_000,
        "fee": 5000,
        "consumed_gas": 50_000,
        "ingested_at": block_time + timedelta(seconds=1),
    } | overrides


def make_swap(trade: dict, **overrides) -> dict:
    """Build a trade's swap: pool balances go from 2 SOL and 4 tokens to 3 SOL and 2 tokens."""
    return {
        "signature": trade["signature"],
        "block_time": trade["block_time"],
        "market_id": f"pool of {trade['coin']}",
        "base_coin": trade["coin"],
        "quote_coin": NATIVE_MINT,
        "direction": trade["direction"],
        "base_pool_balance_before": 4_000_000,
        "base_pool_balance_after": 2_000_000,
        "quote_pool_balance_before": 2_000_000_000,
        "quote_pool_balance_after": 3_000_000_000,
        "ingested_at": trade["ingested_at"],
    } | overrides


def mirror_swap(swap: dict) -> dict:
    """Return the equivalent swap with base and quote exchanged and the direction reversed."""
    opposite_side = {"base": "quote", "quote": "base"}
    renamed = {}
    for name, value in swap.items():
        side, separator, suffix = name.partition("_")
        renamed[opposite_side.get(side, side) + separator + suffix] = value
    return renamed | {
        "direction": {"B": "S", "S": "B"}.get(swap["direction"], swap["direction"])
    }


def block(spec: str, first_tx_idx: int = 0, **overrides) -> list[dict]:
    """Consecutive trades from text such as `bot:B victim:B bot:S`; `-` leaves a place empty."""
    prefix = f"{overrides.get('block_time', NOON):%d%H%M%S}-{overrides.get('slot', 1)}"
    return [
        make_trade(f"{prefix}-{tx_idx}", tx_idx=tx_idx, **overrides)
        | dict(zip(("signing_wallet", "direction"), entry.split(":")))
        for tx_idx, entry in enumerate(spec.split(), first_tx_idx)
        if entry != "-"
    ]


def make_bar(open_time: datetime, close="100.0") -> list:
    """Build a one-minute OHLCV bar in the exchange's response format."""
    start = (open_time - EPOCH) // MILLISECOND
    return [
        start,
        "1.0",
        "2.0",
        "0.5",
        close,
        "10.0",
        start + 59_999,
        "20.0",
        7,
        "3.0",
        "4.0",
        "0",
    ]


def page(page_id: int, body: list | str | None, fetched_at: datetime = NOON) -> dict:
    """Build a raw price page row. A list `body` is serialized as JSON."""
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "start_ms": 0,
        "end_ms": 0,
        "body": text,
    }


def make_listing(coin: str, time: datetime) -> dict:
    """Build a row for the first-trade dictionary."""
    return {
        "coin": coin,
        "token_first_trade_time_utc": time,
        "token_first_trade_dt": time.date(),
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = (dict(zip(schema.names, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_source(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the raw tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def with_swaps(trades: list[dict]) -> dict[str, list[dict]]:
    """Return the `trades` and `swaps` tables, with one matching swap per trade."""
    return {"trades": trades, "swaps": [make_swap(trade) for trade in trades]}
