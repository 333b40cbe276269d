"""Load ingested price pages into the minute price table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from swapflow.functions.times import date_of
from swapflow.plans.prices import (
    find_invalid_pages,
    latest_quotes,
    latest_quote_aggregates,
)
from swapflow.session import run_concurrently
from swapflow.storage.warehouse import Warehouse


def record_rejected_pages(price_pages: DataFrame, warehouse: Warehouse) -> None:
    """Append invalid pages and their bodies to the rejects table, skipping those already there."""
    existing_ids = warehouse.price_rejects.read().select("page_id")
    new_rejects = find_invalid_pages(price_pages).join(
        existing_ids, "page_id", "left_anti"
    )
    warehouse.price_rejects.append(new_rejects)


def load_prices(price_pages: DataFrame, warehouse: Warehouse) -> None:
    """Upsert bars from unprocessed pages into the price table, and record invalid pages.

    The latest fetch for each minute is kept, whether stored or new, so pages can arrive in any
    order. Pages are marked as loaded last, so a failed load is safe to retry. Dates with price
    changes are queued for `reprice`.
    """
    new_pages = price_pages
    if warehouse.loaded_pages.exists():
        new_pages = price_pages.join(
            warehouse.loaded_pages.read(), "page_id", "left_anti"
        )
        first_page = new_pages.select("page_id").orderBy("page_id").first()
        if first_page is None:
            return
        # Predicate pushdown on this bound lets the scan skip the bodies of old pages.
        new_pages = new_pages.where(col("page_id") >= first_page.page_id)

    def queue_reprice_dates(changed: DataFrame) -> None:
        if warehouse.enriched.exists():
            dates = changed.select(
                date_of("minute_utc").alias("block_date_utc")
            ).distinct()
            warehouse.repriced_dates.add(dates)

    run_concurrently(
        warehouse.spark,
        lambda: record_rejected_pages(new_pages, warehouse),
        lambda: warehouse.prices.upsert(
            latest_quotes(new_pages), latest_quote_aggregates(), queue_reprice_dates
        ),
    )
    month = trunc(date_of("fetched_at"), "month").alias("month")
    warehouse.loaded_pages.append(new_pages.select("page_id", month))
