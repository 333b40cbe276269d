"""Sandwich attacks: one wallet trades directly before and after a victim, in one pool and block.

The attacker's front leg trades in the victim's direction and moves the price against them; the back
leg reverses it. All functions operate on the output of `match_trades`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    when,
)

from swapflow.operators.shards import SHARD
from swapflow.plans.records import BALANCE_COLUMNS
from swapflow.sources.schemas import TRADE_COLUMNS

POOL_BLOCK_KEYS = ["block_time", "slot", "market_id"]
# Identifies a sandwich by the position of the victim's trade.
SANDWICH_KEY = ["market_id", "slot", "block_time", "tx_idx"]

_LEG_COLUMNS = [
    name for name in [*TRADE_COLUMNS, *BALANCE_COLUMNS] if name not in POOL_BLOCK_KEYS
]
_RULE_COLUMNS = ["tx_idx", "direction", "signing_wallet"]
_SEGMENT_BITS = 6
# A row's role depends on rows at most this many positions away, the distance between the two legs.
_SEGMENT_OVERLAP = 2


def is_enclosed() -> Column:
    """Check whether the previous transaction has the same direction and the next the opposite.

    Requires the columns added by `with_neighbours`.
    """
    return expr("""
        market_id IS NOT NULL
        AND try_subtract(tx_idx, front_tx_idx) = 1 AND front_direction = direction
        AND try_subtract(back_tx_idx, tx_idx) = 1 AND back_direction <> direction
    """)


def is_victim() -> Column:
    """Check whether the row satisfies `is_enclosed` and a single other wallet signed both legs.

    Requires the columns added by `with_neighbours`.
    """
    return is_enclosed() & expr(
        "front_signing_wallet = back_signing_wallet AND front_signing_wallet <> signing_wallet"
    )


def block_segment() -> Column:
    """Return the row's segment index. Blocks are processed in segments of 64 transactions."""
    return shiftright("tx_idx", _SEGMENT_BITS)


def with_neighbours(
    matched: DataFrame, columns: Sequence[str] = _LEG_COLUMNS
) -> DataFrame:
    """Add `columns` from the adjacent rows in the same pool and block as `front_*` and `back_*`.

    Intended for rows that satisfy `is_enclosed`; a neighbour more than two positions away may
    appear as null.
    """
    return _drop_overlap_rows(
        _with_segment_neighbours(matched, columns, _execution_order_window())
    )


def with_attacker(matched: DataFrame) -> DataFrame:
    """Add the `attacker` wallet that sandwiched each row, or null if the row is not a victim."""
    attacker = when(is_victim(), col("front_signing_wallet")).alias("attacker")
    return with_neighbours(matched, _RULE_COLUMNS).select(*matched.columns, attacker)


def sandwiches(matched: DataFrame, columns: Sequence[str] = _LEG_COLUMNS) -> DataFrame:
    """Return each sandwich's victim row with both legs' `columns`, the wallets and the MEV type."""
    sandwich_columns = {
        "mev_type": col("direction"),
        "attacker": col("front_signing_wallet"),
        "victim": col("signing_wallet"),
    }
    return (
        with_neighbours(matched, columns)
        .where(is_victim())
        .withColumns(sandwich_columns)
    )


def sandwich_alerts(matched: DataFrame) -> DataFrame:
    """Return one alert per sandwich with its pool, position, wallets and transaction signatures."""
    return sandwiches(matched, [*_RULE_COLUMNS, "signature"]).select(
        *SANDWICH_KEY,
        "coin",
        "mev_type",
        "attacker",
        "victim",
        "front_signature",
        col("signature").alias("victim_signature"),
        "back_signature",
    )


def flag_sandwiches(matched: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Flag each row as an attacker's leg, a victim or neither, preserving the row count.

    A leg that closes one sandwich and opens the next gets the type of the one it closes.

    Output is sorted within partitions by the `sorted_by` columns, which must be derived from
    `block_time`. A write partitioned by those columns then needs no additional sort.
    """
    return _with_mev_flags(matched, _primary_mev_type(), sorted_by)


def flag_per_type(matched: DataFrame) -> DataFrame:
    """Like `flag_sandwiches`, but emit one row per type for a leg shared by two sandwiches.

    Filtering the result on `mev_type` gives complete sandwiches, but sums double-count shared legs.
    """
    both_types = array(_primary_mev_type(), coalesce("opens", _primary_mev_type()))
    return _with_mev_flags(matched, explode(array_distinct(both_types)))


def attacker_legs(matched: DataFrame) -> DataFrame:
    """Return each sandwich's front and back legs. A leg shared by two sandwiches appears twice."""
    mev_type_by_leg = create_map(lit("front"), col("opens"), lit("back"), col("closes"))
    return (
        _with_roles(matched)
        .where(_is_leg())
        .select("*", explode(mev_type_by_leg).alias("leg", "mev_type"))
        .where(col("mev_type").isNotNull())
        .select(
            *SANDWICH_KEY,
            "leg",
            "signature",
            col("signing_wallet").alias("attacker"),
            "direction",
            "mev_type",
            (col("opens").isNotNull() & col("closes").isNotNull()).alias("dual_role"),
        )
    )


def _is_leg() -> Column:
    return coalesce("closes", "opens").isNotNull()


def _primary_mev_type() -> Column:
    return coalesce("suffers", "closes", "opens", lit(""))


def _with_mev_flags(
    matched: DataFrame, mev_type: Column, sorted_by: Sequence[str] = ()
) -> DataFrame:
    return _with_roles(matched, sorted_by).select(
        *[name for name in matched.columns if name != SHARD],
        _is_leg().cast("int").alias("mev_transactio_flg"),
        col("suffers").isNotNull().cast("int").alias("mev_victim_flg"),
        mev_type.alias("mev_type"),
    )


def _with_roles(matched: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Add the role columns `suffers` (victim), `opens` (front leg) and `closes` (back leg).

    Each holds the sandwich type, or null if the row does not have that role. Both window passes
    share one sort, and no join back to the trades is needed.
    """
    window = _execution_order_window(sorted_by)
    victim_type = when(is_victim(), col("direction"))
    leg_types = {
        "opens": lead("suffers").over(window),
        "closes": lag("suffers").over(window),
    }
    flagged = _with_segment_neighbours(matched, _RULE_COLUMNS, window).withColumn(
        "suffers", victim_type
    )
    return _drop_overlap_rows(flagged.withColumns(leg_types))


def _with_segment_neighbours(
    matched: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add `columns` from the previous and next rows in the segment as `front_*` and `back_*`.

    Windows are partitioned by block segment, so even a huge block is processed in parallel. Rows
    near a boundary are replicated to the adjacent segment; `_drop_overlap_rows` removes the
    replicas. Rows without a pool cannot be part of a sandwich and are distributed by hash instead.
    """
    segment_size = 2**_SEGMENT_BITS
    segment = col("_home")
    offset = pmod("tx_idx", lit(segment_size))
    target_segments = (
        when(offset < _SEGMENT_OVERLAP, array(segment, segment - 1))
        .when(offset >= segment_size - _SEGMENT_OVERLAP, array(segment, segment + 1))
        .otherwise(array(segment))
    )
    unmatched_salt = when(col("market_id").isNull(), F.hash(*TRADE_COLUMNS))
    segmented = matched.withColumn("_home", coalesce(unmatched_salt, block_segment()))
    return segmented.withColumn("_stretch", explode(target_segments)).withColumns(
        {f"front_{name}": lag(name).over(window) for name in columns}
        | {f"back_{name}": lead(name).over(window) for name in columns}
    )


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.where(col("_stretch") == col("_home")).drop("_stretch", "_home")


def _execution_order_window(sorted_by: Sequence[str] = ()) -> WindowSpec:
    """Build a window in execution order, breaking ties within a transaction deterministically."""
    tiebreakers = [name for name in _LEG_COLUMNS if name != "tx_idx"]
    return Window.partitionBy(*sorted_by, *POOL_BLOCK_KEYS, "_stretch", SHARD).orderBy(
        "tx_idx", *tiebreakers
    )
