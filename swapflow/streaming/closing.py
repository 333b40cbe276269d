"""Buffering of streamed records until their five-minute slice is complete.

A trade, its swap, adjacent trades in the block and their duplicates may arrive in any order. Rows
ingested after the slice's scheduled run time are late, so the slice is final at that point.
Emitting complete slices lets streams reuse the batch plans unchanged and never retract a result.

No rows are lost. Rows that miss their slice go to the job's quarantine table (`set_aside`) with
reason `late`, or `closed` if they were ingested on time but delivered after the slice had closed.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from swapflow.functions.columns import ColumnOrName
from swapflow.functions.times import (
    MICROSECOND,
    MILLISECOND,
    date_of,
    format_duration,
    from_epoch,
    scheduled_run_time,
    since_epoch,
    timestamp_literal,
)
from swapflow.session import run_concurrently
from swapflow.sources.feeds import heartbeat
from swapflow.sources.schemas import record_columns
from swapflow.storage.scratch import stage
from swapflow.storage.warehouse import Warehouse
from swapflow.streaming.sinks import start_foreach_batch, read_batch_watermark

CLOSES_AT = "closes_at"
# A row ingested exactly at the run time is on time, and watermarks have millisecond precision.
CLOSING_MARGIN = MILLISECOND

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClosedBatch:
    """The `rows` finalized by micro-batch `batch_id`, covering the time range `[start, end)`."""

    rows: DataFrame
    start: datetime
    end: datetime
    batch_id: int


def close_due_slices(warehouse: Warehouse, job: str, as_of: datetime) -> None:
    """Send a heartbeat so `job` closes slices that ended at least five minutes before `as_of`.

    No new trades or swaps are required. It takes effect in the job's next micro-batch or on its
    next start. Calling again with the same or an earlier `as_of` has no effect.
    """
    heartbeats = warehouse.clock_ticks(job)
    heartbeats.add(heartbeat(warehouse.spark, heartbeats.schema, as_of))


@dataclass(frozen=True)
class SliceStream:
    """A streaming `job` that emits complete slices from named `feeds` of raw trades or swaps.

    A streaming aggregation deduplicates records and buffers them until the watermark reaches their
    slice's run time, so state holds about ten minutes of data. The global watermark is the minimum
    across inputs, so it tracks the slowest feed's ingestion time minus `disorder`, the tolerance
    for out-of-order delivery. A row with an incorrect block time cannot close a slice early.
    """

    job: str
    feeds: Mapping[str, DataFrame]
    warehouse: Warehouse
    disorder: timedelta = timedelta(0)

    def start(
        self,
        write: Callable[[ClosedBatch], None],
        time_column: Column,
        every: timedelta | None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df.drop(CLOSES_AT),
    ) -> StreamingQuery:
        """Start the query, calling `write` for each micro-batch that finalizes any rows.

        The rows are the deduplicated records of complete slices, each in a struct named after its
        feed. `transform` is applied to that stream, whose event time is `CLOSES_AT`, before it is
        written. `time_column` determines the time range of each batch.
        """
        heartbeats_df = self.warehouse.clock_ticks(self.job).stream()
        heartbeat_offset = lit(self.disorder + CLOSING_MARGIN)
        shifted_heartbeats_df = heartbeats_df.withColumn(
            "ingested_at", col("ingested_at") + heartbeat_offset
        )
        feeds = {
            name: _union([feed, shifted_heartbeats_df])
            for name, feed in self.feeds.items()
        }
        finalized_df = transform(_closed_records(feeds))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            staged_df = self._staged(batch_df, batch_id)
            min_time, max_time, quarantine_date, after_close_count = staged_df.agg(
                F.min(time_column),
                F.max(time_column),
                F.max(date_of("arrival.set_aside_at")),
                count_if(col("reason") == "closed"),
            ).first()

            def write_finalized_rows() -> None:
                if min_time is not None:
                    on_time_df = staged_df.where(col("reason").isNull()).select(
                        *finalized_df.columns
                    )
                    write(
                        ClosedBatch(
                            on_time_df, min_time, max_time + MICROSECOND, batch_id
                        )
                    )

            def quarantine_late_rows() -> None:
                if quarantine_date is not None:
                    late_df = staged_df.where(col("reason").isNotNull()).select(
                        "arrival.*", "reason"
                    )
                    quarantine_df = late_df.withColumn(
                        "set_aside_on", lit(quarantine_date)
                    )
                    self.warehouse.set_aside(self.job).append_batch(
                        quarantine_df, batch_id, [quarantine_date]
                    )

            run_concurrently(
                self.warehouse.spark, write_finalized_rows, quarantine_late_rows
            )
            if after_close_count:
                log.warning(
                    "%s set aside %d rows whose slice had closed",
                    self.job,
                    after_close_count,
                )

        arrival_dfs = [self._arrivals(name, feed) for name, feed in feeds.items()]
        output_df = _union([finalized_df, *arrival_dfs])
        return start_foreach_batch(
            output_df, write_batch, self.warehouse, self.job, every
        )

    def _arrivals(self, name: str, feed: DataFrame) -> DataFrame:
        """Return a stream of raw rows that bypasses aggregation, watermarked on ingestion time."""
        now = from_epoch(unix_micros(current_timestamp()), MICROSECOND).alias(
            "set_aside_at"
        )
        arrival = struct("*", lit(name).alias("source_table"), now).alias("arrival")
        arrival_df = feed.select(
            arrival, _to_zoned_timestamp("ingested_at").alias("landed")
        )
        return arrival_df.withWatermark("landed", format_duration(self.disorder)).drop(
            "landed"
        )

    def _staged(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Stage the finalized rows, plus the raw rows the aggregation dropped and their `reason`.

        Staging allows repeated reads without accessing the state store, and enables adaptive query
        execution, which Spark disables in the session of a stateful stream.
        """
        previous_watermark = timestamp_literal(
            read_batch_watermark(self.warehouse, self.job, batch_id - 1)
        )
        run_time = scheduled_run_time("arrival.block_time")
        reason = when(col("arrival.ingested_at") > run_time, "late").when(
            run_time + lit(CLOSING_MARGIN) <= previous_watermark, "closed"
        )
        filtered_df = batch_df.withColumn("reason", reason).where(
            "arrival IS NULL OR reason IS NOT NULL"
        )
        return self.warehouse.spark.read.schema(filtered_df.schema).parquet(
            stage(filtered_df).path
        )


def _closed_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    margin = lit(MICROSECOND)
    closes_at = _to_zoned_timestamp(
        greatest(scheduled_run_time() + margin, "ingested_at")
    ).alias(CLOSES_AT)
    records_df = _union(
        feed.select(
            struct(*record_columns(feed.schema)).alias(name), closes_at, "ingested_at"
        )
        for name, feed in feeds.items()
    )
    on_time_df = (
        records_df.withWatermark(CLOSES_AT, "0 seconds")
        # Filter on event time so late rows and heartbeats advance the watermark before removal.
        .where(_to_zoned_timestamp(col("ingested_at") + margin) <= col(CLOSES_AT)).drop(
            "ingested_at"
        )
    )
    return on_time_df.groupBy(*on_time_df.columns).count().drop("count")


def _to_zoned_timestamp(time_column: ColumnOrName) -> Column:
    """Convert a timezone-naive UTC timestamp to the `TimestampType` that watermarks require."""
    return timestamp_micros(since_epoch(time_column, MICROSECOND))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
