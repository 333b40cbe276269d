"""Audits of ingestion latency, duplicate deliveries and loader outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from swapflow.functions.times import (
    SLICE,
    block_date,
    date_of,
    floor_time,
    is_late,
    seconds_between,
)
from swapflow.operators.ordered import CHUNK, SUM, KeyedOrdering
from swapflow.operators.ranking import build_distribution, percentile
from swapflow.plans.records import ingestion_aggregates, record_key
from swapflow.storage.scratch import materialize


def _ingestion_records(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return the distinct records of both tables with `block_time` and `ingestion_aggregates`."""
    trade_records, swap_records = (
        raw_df.groupBy("block_time", *record_key(raw_df.schema))
        .agg(*ingestion_aggregates())
        .withColumn("source_table", lit(table_name))
        for table_name, raw_df in (("trades", trades), ("swaps", swaps))
    )
    return trade_records.union(swap_records)


def ingestion_delays(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """Summarize record counts, redeliveries, late arrivals and delays per table and date.

    Delay is measured in seconds from block time to first ingestion. The percentiles are exact.
    """
    delay = seconds_between("block_time", "first_ingested_at")
    records = _ingestion_records(trades, swaps).select(
        "*", block_date(), delay.alias("delay")
    )
    group_keys = ["source_table", "block_date_utc"]
    delay_distribution = build_distribution(
        records,
        group_keys,
        "delay",
        F.sum("copies").alias("copies"),
        count_if(is_late("first_ingested_at")).alias("missed"),
    )
    return delay_distribution.groupBy(*group_keys).agg(
        F.sum("rows").alias("records"),
        (F.sum("copies") - F.sum("rows")).alias("extra_copies"),
        F.sum("missed").alias("missed"),
        percentile("delay", 50).alias("p50_delay"),
        percentile("delay", 99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def find_outages(
    trades: DataFrame, swaps: DataFrame, min_late_records: int = 3
) -> DataFrame:
    """Find outages per table: consecutive slices in which most records arrived late.

    Empty slices do not end an outage. Periods with fewer than `min_late_records` late records are
    ignored as noise. Merging late rows after `recovered_at` repairs the enriched table.
    """
    slices = materialize(
        _ingestion_records(trades, swaps)
        .groupBy("source_table", floor_time("block_time", SLICE).alias("slice_start"))
        .agg(
            count("*").alias("records"),
            count_if(is_late("first_ingested_at")).alias("missed"),
            F.max("first_ingested_at").alias("complete_at"),
        )
        .withColumn("healthy", (2 * col("missed") <= col("records")).cast("int"))
        .withColumn(CHUNK, date_of("slice_start"))
    )
    return (
        KeyedOrdering(["source_table"], ["slice_start"])
        .with_running(slices, SUM, "healthy")
        .where(col("healthy") == 0)
        .groupBy("source_table", "healthy_through")
        .agg(
            F.min("slice_start").alias("outage_start"),
            (F.max("slice_start") + lit(SLICE)).alias("outage_end"),
            F.sum("records").alias("records"),
            F.sum("missed").alias("missed"),
            F.max("complete_at").alias("recovered_at"),
        )
        .where(col("missed") >= min_late_records)
        .drop("healthy_through")
    )
