"""Audits of price coverage: missing minutes on trading days and the pages to refetch.

`prices` must contain a `minute_utc` row for every priced minute, and for no other minutes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, hour, least, lit, minute

from swapflow.functions.amounts import abs_decimal, total
from swapflow.functions.times import (
    DAY,
    MILLISECOND,
    MINUTE,
    SECOND,
    block_date,
    floor_time,
    start_of_day,
    since_epoch,
    day_interval_starts,
)
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import CHUNK, SUM, KeyedOrdering
from swapflow.plans.records import distinct_trades
from swapflow.storage.scratch import materialize

# Maximum number of bars the exchange returns per request.
PAGE_MINUTES = 1000


def _trading_minutes(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per minute of each trading day, with its `sol_price` or null."""
    return (
        trades.select(block_date())
        .distinct()
        .withColumn(
            "minute_utc", explode(day_interval_starts("block_date_utc", MINUTE))
        )
        .join(prices, "minute_utc", "left")
    )


def plan_price_requests(
    trades: DataFrame, prices: DataFrame, page_minutes: int = PAGE_MINUTES
) -> DataFrame:
    """Plan the price requests for each trading day; `refetch` flags those with missing minutes.

    Each request ends where the next begins, and the last request of a day ends at 23:59:59.
    """
    minute_of_day = hour("minute_utc") * 60 + minute("minute_utc")
    page_no = (floor(minute_of_day / page_minutes) + 1).cast("int")
    page_end = least(
        F.max("minute_utc") + lit(MINUTE),
        start_of_day("block_date_utc") + lit(DAY - SECOND),
    )
    return (
        _trading_minutes(trades, prices)
        .groupBy("block_date_utc", page_no.alias("page_no"))
        .agg(
            since_epoch(F.min("minute_utc"), MILLISECOND).alias("start_ms"),
            since_epoch(page_end, MILLISECOND).alias("end_ms"),
            count("*").alias("minutes_wanted"),
            count("sol_price").alias("minutes_priced"),
        )
        .withColumn("refetch", col("minutes_priced") < col("minutes_wanted"))
    )


def find_price_gaps(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Find ranges of consecutive unpriced minutes, with the affected trade count and volume."""
    unpriced_minutes = materialize(
        _trading_minutes(trades, prices)
        .where(col("sol_price").isNull())
        .select(
            col("block_date_utc").alias(CHUNK), "minute_utc", lit(1).alias("minutes")
        )
    )
    numbered = KeyedOrdering(keys=[], order=["minute_utc"]).with_running(
        unpriced_minutes, SUM, "minutes"
    )
    # Gaps and islands: epoch minute minus running count is constant across consecutive minutes.
    gap_id = since_epoch("minute_utc", MINUTE) - col("minutes_through")
    gaps = Dimension(numbered.select("minute_utc", gap_id.alias("gap")), "minute_utc")

    minute_trades = trades.withColumn("minute_utc", floor_time("block_time", MINUTE))
    unpriced_trades = distinct_trades(
        gaps.attach_to(minute_trades, "inner"), "gap", "slot", "lamports"
    )
    return (
        gaps.rows.unionByName(unpriced_trades, allowMissingColumns=True)
        .groupBy("gap")
        .agg(
            F.min("minute_utc").alias("gap_start"),
            (F.max("minute_utc") + lit(MINUTE)).alias("gap_end"),
            count("minute_utc").alias("minutes"),
            count("slot").alias("trades"),
            total(abs_decimal("lamports")).alias("lamports"),
        )
        .drop("gap")
    )
