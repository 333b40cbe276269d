"""Join each trade to the pool swap that executed it."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from swapflow.functions.amounts import to_exact_decimal, abs_decimal
from swapflow.operators.copies import deduplicate_by_sort, deduplicate
from swapflow.operators.shards import SHARD, ShardLayout, plan_time_layouts
from swapflow.plans.records import BALANCE_COLUMNS, orient_swaps
from swapflow.sources.schemas import TRADE_COLUMNS
from swapflow.sources.tables import read_swaps, read_trades

MATCH_KEYS = ["block_time", "signature", "coin", "direction"]
POOL_COLUMNS = ["market_id", *BALANCE_COLUMNS]

Transform = Callable[[DataFrame], DataFrame]


def match_trades(
    trades: DataFrame,
    swaps: DataFrame,
    layouts: list[ShardLayout] | None = None,
    then: Transform | None = None,
) -> DataFrame:
    """Left join deduplicated trades to swaps, adding each matching swap's pool and raw balances.

    Trades have no pool ID, so if a transaction swaps one coin in the same direction in several
    pools, its trades and those swaps join many-to-many. Unmatched trades are kept, with null pool
    columns.

    Extra columns on `trades` are preserved, as is `SHARD`, which lets sandwich detection reuse the
    shuffle. If `layouts` is omitted, the inputs are profiled first to plan them.

    Pass sandwich detection as `then`. It is applied to each layout separately, because Spark loses
    the output partitioning after a union and would shuffle all rows again.
    """
    trades = trades.drop("ingested_at")
    directed_swaps = orient_swaps(swaps).where(col("direction").isNotNull())
    layouts = layouts or plan_time_layouts(trades, swaps)
    parts = [
        _join_trades_to_swaps(trades, directed_swaps, layout) for layout in layouts
    ]
    return reduce(DataFrame.union, map(then, parts) if then else parts)


def _join_trades_to_swaps(
    trades: DataFrame, swaps: DataFrame, layout: ShardLayout
) -> DataFrame:
    trades, swaps = (_deduplicate_layout_rows(df, layout) for df in (trades, swaps))
    # Both sides are already co-partitioned, and unlike a hash join, a sort-merge join can spill.
    matched = trades.join(swaps.hint("merge"), [*MATCH_KEYS, SHARD], "left")
    return matched.select(*trades.columns, *POOL_COLUMNS)


def _deduplicate_layout_rows(df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Deduplicate a layout's rows. Skewed dates are deduplicated before the shuffle."""
    sharded = layout.arrange(df)
    if layout.shards:
        return deduplicate_by_sort(sharded, *MATCH_KEYS, SHARD)
    return deduplicate(sharded, SHARD)


def read_matched(
    spark: SparkSession, source: str, then: Transform | None = None
) -> DataFrame:
    """Read trades and swaps from a source directory and join them."""
    return match_trades(
        read_trades(spark, source), read_swaps(spark, source), then=then
    )


def select_best_matches(matched: DataFrame) -> DataFrame:
    """Return one row per trade, with the swap that most likely executed it.

    Sums over `matched` count a trade once per swap. The correct swap changed the pool balances by
    the trade's amounts, so the closest one is selected. `candidates` counts the matching swaps, and
    `amounts_agree` is true for an exact match.
    """
    diff = _amount_mismatch("token", "coin_amount") + _amount_mismatch(
        "native", "lamports"
    )
    best = F.min(
        struct(diff.isNull().alias("unknown"), diff.alias("misfit"), *POOL_COLUMNS)
    )
    return (
        matched.groupBy(*TRADE_COLUMNS, SHARD)
        .agg(
            *[best[name].alias(name) for name in POOL_COLUMNS],
            count("market_id").alias("candidates"),
            best["misfit"].eqNullSafe(0).alias("amounts_agree"),
        )
        .drop(SHARD)
    )


def _amount_mismatch(side: str, amount_col: str) -> Column:
    balance_change = F.abs(
        to_exact_decimal(f"{side}_after") - to_exact_decimal(f"{side}_before")
    )
    return F.abs(balance_change - abs_decimal(amount_col))
