"""Per-token volume and buying pressure in sliding windows over the trade stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from swapflow.functions.amounts import (
    has_direction,
    is_buy,
    is_sell,
    abs_decimal,
    total,
)
from swapflow.functions.times import (
    MICROSECOND,
    RUN_DELAY,
    SLICE,
    date_of,
    dates_between,
    format_duration,
    from_epoch,
)
from swapflow.storage.warehouse import Warehouse
from swapflow.streaming.closing import (
    CLOSES_AT,
    CLOSING_MARGIN,
    ClosedBatch,
    SliceStream,
)

VOLUME_STREAM = "token_volume"


def sliding_volume(records: DataFrame, slices: int = 3) -> DataFrame:
    """Emit one final row per coin and window of `slices` slices once its last slice closes.

    Windows are defined on the slice closing time, since that is the watermark column, and are then
    labelled with the block times they cover.
    """
    duration = slices * SLICE
    # With this offset, the watermark that closes a window's last slice also finalizes the window.
    offset = CLOSING_MARGIN
    window = F.window(
        CLOSES_AT,
        format_duration(duration),
        format_duration(SLICE),
        format_duration(offset),
    )
    last_run_time = from_epoch(unix_micros("window.end"), MICROSECOND) - lit(offset)
    window_end = last_run_time - lit(RUN_DELAY - SLICE)
    # Aggregate conditionally: a filter would be pushed below the watermark and drop the heartbeats.
    is_valid = has_direction() & col("lamports").isNotNull()
    lamports = abs_decimal("lamports")
    return (
        records.select("trades.*", CLOSES_AT)
        .groupBy("coin", window)
        .agg(
            count_if(is_valid).alias("trades"),
            total(lamports, where=is_buy()).alias("buy_lamports"),
            total(lamports, where=is_sell()).alias("sell_lamports"),
        )
        .where(col("trades") > 0)
        .select(
            "coin",
            (window_end - lit(duration)).alias("window_start"),
            window_end.alias("window_end"),
            "trades",
            "buy_lamports",
            "sell_lamports",
        )
    )


def start_token_volume(
    trades: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    max_out_of_order: timedelta = timedelta(0),
) -> list[StreamingQuery]:
    """Append each finalized 15-minute window to `warehouse.token_volume`."""

    def write_batch(batch: ClosedBatch) -> None:
        volumes = batch.rows.withColumn("window_date", date_of("window_start"))
        dates = dates_between(batch.start, batch.end)
        warehouse.token_volume.append_batch(volumes, batch.batch_id, dates)

    stream = SliceStream(VOLUME_STREAM, {"trades": trades}, warehouse, max_out_of_order)
    return [stream.start(write_batch, col("window_start"), every, sliding_volume)]
