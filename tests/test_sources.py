"""Tests for reading source tables: partition pruning and schema validation."""

import re
import shutil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from swapflow.functions.times import block_date
from swapflow.sources.schemas import TRADES_SCHEMA
from swapflow.sources.tables import MissingColumnsError, Sources, read_trades
from tests.support.compare import executed_plan, values
from tests.support.rows import at, make_trade, with_swaps


@pytest.fixture
def rewritten(spark, source_of, tmp_path):
    """Return a factory that builds a three-day source folder, writing trades and swaps with `write_table`."""
    trades = [make_trade(f"day {day}", block_time=at(days=day)) for day in range(3)]
    source_dir = source_of(**with_swaps(trades))
    target_dir = tmp_path / "rewritten"

    def rewrite(write_table) -> str:
        shutil.copytree(
            source_dir, target_dir, ignore=shutil.ignore_patterns("trades.*", "swaps.*")
        )
        for table in ("trades.parquet", "swaps.parquet"):
            write_table(
                spark.read.parquet(f"{source_dir}/{table}"), str(target_dir / table)
            )
        return str(target_dir)

    return rewrite


def test_date_partitioned_tables_use_partition_pruning(spark, rewritten):
    def write_partitioned_by_date(df: DataFrame, path: str) -> None:
        df.select("*", block_date()).write.partitionBy("block_date_utc").parquet(path)

    source = rewritten(write_partitioned_by_date)
    assert read_trades(spark, source).schema == TRADES_SCHEMA

    trades = (
        Sources.from_folder(spark, source)
        .between(at(days=1), at(days=1, minutes=5))
        .trades
    )
    assert values(trades, "signature") == ["day 1"]
    assert re.search(
        r"PartitionFilters: \[[^\]]*block_date_utc#\d+ >=", executed_plan(trades)
    )


def test_rejects_source_table_with_missing_column(spark, rewritten):
    source = rewritten(lambda df, path: df.drop("lamports").write.parquet(path))
    with pytest.raises(MissingColumnsError, match="trades .* lacks lamports"):
        Sources.from_folder(spark, source)


@pytest.mark.parametrize(
    ("drift", "message"),
    [
        (lambda df: df.drop("signature"), "lacks signature"),
        (lambda df: df.withColumn("direction", lit(1)), r"in direction \(int\)"),
    ],
)
def test_schema_drift_in_appended_file_is_detected_only_in_scanned_partitions(
    spark, rewritten, drift, message
):
    def write_with_schema_drift(df: DataFrame, path: str) -> None:
        dated_df = df.select("*", block_date())
        for batch_df in (dated_df, drift(dated_df.where("signature = 'day 1'"))):
            batch_df.write.mode("append").partitionBy("block_date_utc").parquet(path)

    source = rewritten(write_with_schema_drift)
    with pytest.raises(MissingColumnsError, match=message):
        Sources.from_folder(spark, source, since=at(days=1).date())
    Sources.from_folder(spark, source, since=at(days=2).date())
