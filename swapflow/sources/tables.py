"""Batch readers. A source folder holds one `<table>.parquet` file or directory per raw table.

Trades and swaps may be partitioned by `block_date_utc`, which enables partition pruning for jobs
that process a time range. Otherwise, those jobs rely on Parquet statistics for data skipping.
"""

import re
from dataclasses import dataclass, fields, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, xxhash64

from swapflow.functions.times import (
    MICROSECOND,
    from_epoch,
    in_period,
    date_overlaps_period,
)
from swapflow.session import run_concurrently
from swapflow.sources.schemas import PRICE_PAGES_SCHEMA, RAW_TABLE_SCHEMAS
from swapflow.storage.footers import find_schema_mismatches


class MissingColumnsError(ValueError):
    """Raised when a declared column is missing from a raw table file or has the wrong type."""


def _scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema plus any partition columns."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[table]).parquet(
        f"{folder}/{table}.parquet"
    )


def _validate_and_scan(
    spark: SparkSession, folder: str, table: str, since: date | None
) -> DataFrame:
    """Read a raw table and validate its file schemas, except in partitions before `since`.

    Spark silently reads missing columns as nulls, which must not reach published tables.
    """

    def should_validate(file: str) -> bool:
        date_match = re.search(r"/block_date_utc=([\d-]+)/", file)
        return not (since and date_match) or date_match[1] >= since.isoformat()

    df = _scan(spark, folder, table)
    files = list(filter(should_validate, df.inputFiles()))
    if mismatches := find_schema_mismatches(
        spark, files, RAW_TABLE_SCHEMAS[table], allow_others=True
    ):
        raise MissingColumnsError(
            f"A file of {table} in {folder} {', '.join(mismatches)}"
        )
    return df


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _scan(spark, folder, table).to(RAW_TABLE_SCHEMAS[table])


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw trades, including duplicates and late-arriving rows."""
    return _read(spark, folder, "trades")


def read_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw pool swaps, including duplicates and late-arriving rows."""
    return _read(spark, folder, "swaps")


def read_price_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw price pages, including failed responses."""
    return _read(spark, folder, "price_pages")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read price pages from a folder containing one exchange API response per file.

    `fetched_at` is the file's modification time. The requested range is unknown and left null.
    """
    modified_micros = unix_micros("_metadata.file_modification_time")
    return (
        spark.read.text(folder, wholetext=True)
        .select(
            xxhash64("_metadata.file_name", modified_micros).alias("page_id"),
            from_epoch(modified_micros, MICROSECOND).alias("fetched_at"),
            col("value").alias("body"),
        )
        .to(PRICE_PAGES_SCHEMA)
    )


def read_first_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the coins known before the first job run. A coin may appear more than once."""
    return _read(spark, folder, "first_trades")


def read_token_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decimals declared by each token mint."""
    return _read(spark, folder, "token_decimals")


@dataclass(frozen=True)
class Sources:
    """The four enrichment inputs. Accepts any DataFrames that match the declared schemas."""

    trades: DataFrame
    swaps: DataFrame
    price_pages: DataFrame
    first_trades: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, since: date | None = None
    ) -> "Sources":
        """Read all inputs from a source folder. Raises `MissingColumnsError` on a schema mismatch.

        All files are validated by default. Pass `since` to skip validation of earlier partitions
        that the job will not read.
        """
        scans = [
            partial(_validate_and_scan, spark, folder, table.name, since)
            for table in fields(cls)
        ]
        return cls(*run_concurrently(spark, *scans))

    def where(self, condition: Column) -> "Sources":
        """Filter trades and swaps by a condition on their shared columns."""
        return replace(
            self, trades=self.trades.where(condition), swaps=self.swaps.where(condition)
        )

    def between(
        self, start: date | datetime | None, end: date | datetime | None
    ) -> "Sources":
        """Filter trades and swaps to `start <= block_time < end`."""
        condition = in_period("block_time", start, end)
        if all("block_date_utc" in df.columns for df in (self.trades, self.swaps)):
            condition &= date_overlaps_period(start, end)
        return self.where(condition)
