"""Compute scaled amounts, pool prices, slippage, USDT value and liquidity for matched trades.

In the published columns `base` is always the native side of the pool and `quote` the token side.
A null operand or division by zero yields null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swapflow.functions.amounts import abs_bigint, to_sol, to_tokens, safe_divide

METRIC_COLUMNS = [
    "block_time",
    "signature",
    "signing_wallet",
    "coin",
    "market_id",
    "slot",
    "tx_idx",
    "direction",
    "coin_amount",
    "sol_amount",
    "provided_gas_fee",
    "provided_gas_limit",
    "fee",
    "consumed_gas",
    "quote_pool_balance_before",
    "quote_pool_balance_after",
    "base_pool_balance_before",
    "base_pool_balance_after",
    "price_before_deal",
    "price_after_deal",
    "slippage_perc",
    "sol_price",
    "usdt_amount",
    "liquidity_before",
    "liquidity_after",
]

_GAS_COLUMNS = ["provided_gas_fee", "provided_gas_limit", "consumed_gas"]


def _pool_state(phase: str) -> dict[str, Column]:
    """Return the pool's balance and price columns `before` or `after` the trade."""
    sol = to_sol(f"native_{phase}")
    tokens = to_tokens(f"token_{phase}")
    return {
        f"base_pool_balance_{phase}": sol,
        f"quote_pool_balance_{phase}": tokens,
        f"price_{phase}_deal": safe_divide(sol, tokens),
    }


def _liquidity(phase: str) -> Column:
    """Return the USDT value of both sides of the pool, valuing tokens at the pool price."""
    tokens_in_sol = col(f"quote_pool_balance_{phase}") * col(f"price_{phase}_deal")
    sol_price = col("sol_price")
    return col(f"base_pool_balance_{phase}") * sol_price + tokens_in_sol * sol_price


def usdt_columns() -> dict[str, Column]:
    """Return the metrics that depend on `sol_price`, derived from the other published columns."""
    return {
        "usdt_amount": col("sol_amount") * col("sol_price"),
        "liquidity_before": _liquidity("before"),
        "liquidity_after": _liquidity("after"),
    }


def with_metrics(priced_trades: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS` to matched trades with a `sol_price`, replacing same-named raw columns.

    Despite its name, `slippage_perc` is a fraction: 0.01 means that the price rose by 1%.
    """
    amounts = {
        "coin_amount": F.abs(to_tokens("coin_amount")),
        "sol_amount": F.abs(to_sol("lamports")),
        "fee": F.abs(to_sol("fee")),
    }
    gas = {name: abs_bigint(name) for name in _GAS_COLUMNS}
    slippage = {
        "slippage_perc": safe_divide("price_after_deal", "price_before_deal") - 1
    }
    scaled = priced_trades.withColumns(
        amounts | gas | _pool_state("before") | _pool_state("after")
    )
    return scaled.withColumns(slippage | usdt_columns())
