"""The enriched trade table: matched trades with metrics, first-trade times and sandwich flags.

Rows with different `block_time` values are independent. Any set of timestamps, such as a slice or
a date, can therefore be enriched incrementally and yields the same rows as a full refresh.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, substring_index, when

from swapflow.functions.columns import digest
from swapflow.functions.times import block_date, date_of, to_moscow_time
from swapflow.operators.lookup import Dimension
from swapflow.operators.shards import ShardLayout, plan_time_layouts
from swapflow.plans.first_trades import FIRST_DATE, FIRST_TIME, traded_coins
from swapflow.plans.matching import POOL_COLUMNS, match_trades
from swapflow.plans.metrics import with_metrics
from swapflow.plans.prices import with_sol_price
from swapflow.plans.sandwiches import flag_sandwiches
from swapflow.session import run_concurrently
from swapflow.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    TRADE_COLUMNS,
    schema,
)

# The 33 published columns. `block_time_gtm3` and `mev_transactio_flg` keep their misspellings for
# compatibility with existing consumers of the table.
ENRICHED_SCHEMA = schema(
    transaction_id=TEXT,
    block_date_utc=DATE,
    block_time_utc=TIME,
    block_time_gtm3=TIME,
    signature=TEXT,
    signing_wallet=TEXT,
    coin=TEXT,
    market_id=TEXT,
    slot=BIGINT,
    tx_idx=BIGINT,
    direction=TEXT,
    coin_amount=DOUBLE,
    sol_amount=DOUBLE,
    provided_gas_fee=BIGINT,
    provided_gas_limit=BIGINT,
    fee=DOUBLE,
    consumed_gas=BIGINT,
    quote_pool_balance_before=DOUBLE,
    quote_pool_balance_after=DOUBLE,
    base_pool_balance_before=DOUBLE,
    base_pool_balance_after=DOUBLE,
    price_before_deal=DOUBLE,
    price_after_deal=DOUBLE,
    slippage_perc=DOUBLE,
    sol_price=DOUBLE,
    usdt_amount=DOUBLE,
    liquidity_before=DOUBLE,
    liquidity_after=DOUBLE,
    token_first_trade_dt=DATE,
    token_first_trade_time_utc=TIME,
    mev_transactio_flg=INT,
    mev_victim_flg=INT,
    mev_type=TEXT,
)

_SWAP_SEPARATOR = "/"


def transaction_id() -> Column:
    """Build a deterministic ID for a matched row: `slot:tx_idx:trade digest/swap digest`.

    `slot` and `tx_idx` identify the transaction, so the digests only need to be unique within it.
    """
    trade_key = concat_ws(":", "slot", "tx_idx", F.hex(digest(*TRADE_COLUMNS)))
    swap_key = when(col("market_id").isNotNull(), F.hex(digest(*POOL_COLUMNS)))
    return concat_ws(_SWAP_SEPARATOR, trade_key, swap_key)


def trade_id() -> Column:
    """Extract the trade part of `transaction_id`, which is the whole ID if no swap matched."""
    return substring_index("transaction_id", _SWAP_SEPARATOR, 1)


def enrich(
    trades: DataFrame,
    swaps: DataFrame,
    prices: DataFrame,
    first_times: DataFrame | Callable[[], Dimension],
    known_at: Column | None = None,
) -> DataFrame:
    """Transform raw trades and swaps into `ENRICHED_SCHEMA` rows, clustered by date for writing.

    `prices` has one `sol_price` per `minute_utc`. `first_times` has one first-trade time per
    `coin`, or is a callable that builds that lookup concurrently with the other steps. `known_at`
    is an optional point-in-time cutoff over the trade's columns: the first-trade time is set to
    null where its `registered_at` is later than the cutoff.

    Both lookups are joined before the shuffle by time, so regardless of join strategy they add no
    shuffle between that one and the write.
    """
    priced_trades, coin_lookup, layouts = run_concurrently(
        trades.sparkSession,
        lambda: with_sol_price(trades, prices),
        lambda: (
            first_times()
            if callable(first_times)
            else traded_coins(first_times, trades)
        ),
        lambda: plan_time_layouts(trades, swaps),
    )
    first_time = col(FIRST_TIME)
    if known_at is not None:
        first_time = when(col("registered_at") > known_at, None).otherwise(first_time)
    joined = coin_lookup.attach_to(priced_trades).select(
        *TRADE_COLUMNS, "sol_price", first_time.alias(FIRST_TIME)
    )
    return reduce(
        DataFrame.union,
        [_build_enriched_rows(joined, swaps, layout) for layout in layouts],
    )


def _build_enriched_rows(
    trades: DataFrame, swaps: DataFrame, layout: ShardLayout
) -> DataFrame:
    matched = match_trades(trades, swaps, [layout]).select("*", block_date())
    flagged = flag_sandwiches(matched, sorted_by=["block_date_utc"])
    with_derived_columns = flagged.withColumns(
        {
            "transaction_id": transaction_id(),
            "block_time_utc": col("block_time"),
            "block_time_gtm3": to_moscow_time("block_time"),
            FIRST_DATE: date_of(FIRST_TIME),
        }
    )
    enriched = with_metrics(with_derived_columns).select(*ENRICHED_SCHEMA.names)
    return enriched if layout.shards else enriched.hint("rebalance", "block_date_utc")
