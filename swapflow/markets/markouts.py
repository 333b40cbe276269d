"""Trade markouts: compare execution prices with later pool prices to identify informed trading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullifzero, struct, when

from swapflow.functions.amounts import (
    all_positive,
    to_sol,
    to_tokens,
    is_buy,
    pool_price,
    safe_divide,
)
from swapflow.functions.times import SECOND
from swapflow.operators.ordered import MAX, KeyedOrdering
from swapflow.storage.scratch import materialize

_TIMELINE = KeyedOrdering(["market_id"], ["moment"])


def compute_markouts(
    best_matches: DataFrame,
    trades: DataFrame,
    horizon_seconds: Sequence[int] = (60, 300, 3600),
) -> DataFrame:
    """Compute markouts per horizon for trades with both amounts and positive post-trade reserves.

    `later_price` is the pool's price as of the horizon, with no staleness limit. A `markout_ratio`
    above 1 favours the trader. Both are null if the horizon is after the latest trade in `trades`.
    """
    valid_matches = best_matches.where(all_positive("native_after", "token_after"))
    price = F.abs(safe_divide(to_sol(nullifzero("lamports")), to_tokens("coin_amount")))
    state = struct(
        "block_time", "slot", "tx_idx", "native_after", "token_after", pool_price()
    )
    trade_cols = ["signature", "block_time", "signing_wallet", "market_id", "direction"]
    states = materialize(
        valid_matches.select(
            *trade_cols, price.alias("trade_price"), state.alias("state")
        )
    )

    trade_horizons = (
        states.drop("state")
        .dropna(subset="trade_price")
        .withColumn("horizon_seconds", explode(lit(list(horizon_seconds))))
        .withColumn("moment", col("block_time") + lit(SECOND) * col("horizon_seconds"))
    )
    in_data_range = col("moment") <= trades.agg(F.max("block_time")).scalar()
    horizon_prices = materialize(
        _lookup_prices_as_of(trade_horizons, states).where(in_data_range)
    )
    buy_markout = when(is_buy(), safe_divide("later_price", "trade_price"))
    return trade_horizons.join(horizon_prices, ["market_id", "moment"], "left").select(
        *trade_cols,
        "horizon_seconds",
        "trade_price",
        "later_price",
        buy_markout.otherwise(safe_divide("trade_price", "later_price")).alias(
            "markout_ratio"
        ),
    )


def _lookup_prices_as_of(lookups: DataFrame, states: DataFrame) -> DataFrame:
    """Return the as-of price (`later_price`) for each `market_id` and `moment` in `lookups`.

    States and lookups are aggregated to one row per pool and timestamp, then the latest state is
    forward-filled, so each lookup matches at most one state.
    """

    def forward_fill_prices(timeline: DataFrame) -> DataFrame:
        filled_lookups = _TIMELINE.with_running(timeline, MAX, "state").where("asked")
        price = col("state_through.price_sol").alias("later_price")
        return filled_lookups.select("market_id", "moment", price)

    state_updates = states.select(
        "market_id", col("block_time").alias("moment"), "state"
    )
    lookup_keys = lookups.select("market_id", "moment", lit(True).alias("asked"))
    timeline = (
        state_updates.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("market_id", "moment")
        .agg(F.max("state").alias("state"), F.max("asked").alias("asked"))
    )
    return _TIMELINE.over_distinct(materialize(timeline), forward_fill_prices)
