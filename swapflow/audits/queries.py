"""Audit queries that run against a source directory."""

from pyspark.sql import DataFrame, SparkSession

from swapflow.audits import landing, matching, prices, slices
from swapflow.plans.prices import minute_prices
from swapflow.sources.tables import read_price_pages, read_swaps, read_trades


def slice_plan(spark: SparkSession, source: str) -> DataFrame:
    """List the five-minute slices of a backfill, with their run times and input sizes."""
    return slices.slice_sizes(read_trades(spark, source), read_swaps(spark, source))


def slice_boundary_audit(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the trades that would be duplicated if both slice bounds were inclusive."""
    return slices.boundary_trades(read_trades(spark, source))


def late_rows_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report ingestion delays, late arrivals and redeliveries per source table and date."""
    return landing.ingestion_delays(
        read_trades(spark, source), read_swaps(spark, source)
    )


def loader_outages(spark: SparkSession, source: str) -> DataFrame:
    """Find periods in which loader lag caused most records to miss their scheduled run."""
    return landing.find_outages(read_trades(spark, source), read_swaps(spark, source))


def join_match_audit(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile trades with swaps per date: one-to-one matches, fan-outs and unmatched rows."""
    return matching.count_match_types(
        read_trades(spark, source), read_swaps(spark, source)
    )


def price_page_plan(spark: SparkSession, source: str) -> DataFrame:
    """List the price requests that cover each trading day and flag those to refetch."""
    prices_df = minute_prices(read_price_pages(spark, source))
    return prices.plan_price_requests(read_trades(spark, source), prices_df)


def price_gap_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report gaps in the minute prices, with the affected trade count and volume."""
    prices_df = minute_prices(read_price_pages(spark, source))
    return prices.find_price_gaps(read_trades(spark, source), prices_df)
