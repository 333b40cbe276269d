"""Positions and realised profit per wallet and token, excluding transaction fees.

Buys and sells are identified by `direction`; the signs of the amounts are not trusted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from swapflow.functions.amounts import (
    to_sol,
    is_buy,
    is_sell,
    abs_decimal,
    safe_divide,
    total,
)
from swapflow.operators.ordered import MAX, SUM, KeyedOrdering
from swapflow.plans.records import (
    RECORD_KEY,
    distinct_trades,
    is_complete_trade,
    project_trades,
)

POSITION_KEYS = ["signing_wallet", "coin"]

_FILL_COLUMNS = ["direction", "coin_amount", "lamports"]
# Buys sort before sells within a transaction. The record key is the final tie-breaker.
_LOT_ORDER = KeyedOrdering(
    POSITION_KEYS, ["slot", "tx_idx", *_FILL_COLUMNS, *RECORD_KEY]
)


def compute_positions(trades: DataFrame) -> DataFrame:
    """Aggregate buys, sells, token balance and net cash per wallet and coin, in exact raw units."""
    tokens = abs_decimal("coin_amount")
    lamports = abs_decimal("lamports")
    bought = total(tokens, where=is_buy())
    sold = total(tokens, where=is_sell())
    spent = total(lamports, where=is_buy())
    received = total(lamports, where=is_sell())
    return (
        distinct_trades(
            trades.where(is_complete_trade()),
            *POSITION_KEYS,
            *_FILL_COLUMNS,
            "block_time"
        )
        .groupBy(*POSITION_KEYS)
        .agg(
            count_if(is_buy()).alias("buys"),
            count_if(is_sell()).alias("sells"),
            bought.alias("tokens_bought"),
            sold.alias("tokens_sold"),
            spent.alias("lamports_spent"),
            received.alias("lamports_received"),
            (bought - sold).alias("token_balance"),
            (received - spent).alias("net_lamports"),
            F.min("block_time").alias("first_trade"),
            F.max("block_time").alias("last_trade"),
        )
    )


def fifo_profit(trades: DataFrame) -> DataFrame:
    """Compute the proceeds and cost basis of tokens sold using FIFO lot matching.

    Any quantity sold in excess of the open lots is uncovered and never matched to a later buy.
    Running aggregates replace an explicit queue of lots:

    * the cumulative uncovered quantity is the running maximum of the deficit (sold minus bought),
      and a sell is uncovered by the amount it raises that maximum;
    * covered sells consume the oldest buys first, so a buy is matched to the extent that it falls
      within the first N tokens bought, where N is the total matched quantity.
    """
    valid_trades = trades.where(is_complete_trade() & (col("coin_amount") != 0))
    fills = project_trades(
        valid_trades, *POSITION_KEYS, *_FILL_COLUMNS, "slot", "tx_idx"
    )
    unsigned = fills.withColumns(
        {name: abs_decimal(name) for name in ("coin_amount", "lamports")}
    )
    return _LOT_ORDER.over_distinct(unsigned, _match_lots)


def _match_lots(deals: DataFrame) -> DataFrame:
    tokens, zero = col("coin_amount"), lit(0)
    deltas = deals.withColumns(
        {
            "bought": when(is_buy(), tokens).otherwise(0),
            "deficit": when(is_buy(), -tokens).otherwise(tokens),
        }
    )
    with_running_sums = _LOT_ORDER.with_running(
        deltas, SUM, "bought", "deficit"
    ).withColumns(
        {
            "short_before": col("deficit_through") - col("deficit"),
            "short_after": greatest("deficit_through", zero),
        }
    )
    with_running_max = _LOT_ORDER.with_running(
        with_running_sums, MAX, "short_before", "short_after"
    )

    uncovered = greatest(col("short_after") - col("short_before_through"), zero)
    total_sold = col("bought_total") + col("deficit_total")
    total_matched = total_sold - col("short_after_total")
    bought_before = col("bought_through") - tokens
    consumed = least(greatest(total_matched - bought_before, zero), tokens)

    matched = col("matched")
    matched_sol = to_sol("lamports") * safe_divide(matched, tokens)
    return (
        with_running_max.withColumn(
            "matched", when(is_buy(), consumed).otherwise(tokens - uncovered)
        )
        .groupBy(*POSITION_KEYS)
        .agg(
            total(matched, where=is_sell()).alias("matched_tokens"),
            total(tokens - matched, where=is_sell()).alias("uncovered_tokens"),
            total(tokens - matched, where=is_buy()).alias("open_tokens"),
            total(matched_sol, where=is_sell()).alias("proceeds_sol"),
            total(matched_sol, where=is_buy()).alias("cost_sol"),
        )
    )
