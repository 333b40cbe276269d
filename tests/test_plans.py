"""Tests for physical plans: shuffle counts, partition balance and predicate pushdown."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    day,
    floor,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from swapflow.functions.times import RUN_DELAY, in_period
from swapflow.jobs.appending import read_enriched_between
from swapflow.jobs.backfill import backfill, build_enriched_from_sources
from swapflow.jobs.slices import run_due_slices, unseen_swaps
from swapflow.operators import shards
from swapflow.operators.shards import SHARD_SIZE_SETTING, plan_time_layouts
from swapflow.plans.enriched import enrich
from swapflow.plans.first_trades import first_swaps, first_trade_times
from swapflow.plans.prices import minute_prices
from swapflow.plans.queries import mev_flags
from swapflow.session import get_setting_bytes, temporary_settings
from swapflow.sources.tables import Sources, read_swaps, read_trades
from swapflow.storage.table import Table
from swapflow.wallets.queries import wallet_fifo_profit, wallet_sessions
from tests.support.compare import data_files, executed_plan, values
from tests.support.rows import NOON, at, block, with_swaps


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_enrichment_shuffles_each_input_once(spark, data_dir):
    sources = Sources.from_folder(spark, str(data_dir / "sf0.1"))
    first_times = first_trade_times(sources.swaps, sources.first_trades)
    enriched_df = enrich(
        sources.trades, sources.swaps, minute_prices(sources.price_pages), first_times
    )
    plan = executed_plan(enriched_df.where("mev_transactio_flg = 1"))
    assert count_shuffles(plan) == 2
    post_join_plan = plan.split("SortMergeJoin")[0]
    assert (post_join_plan.count("Window ["), post_join_plan.count("Sort [")) == (2, 1)
    assert "Python" not in plan


def test_shard_write_uses_three_sorts_and_no_hash_aggregate(
    spark, source_of, warehouse
):
    trades = block("bot:B victim:B bot:S") + block(
        "bot:S victim:S bot:B", block_time=at(days=1)
    )
    sources = Sources.from_folder(spark, source_of(**with_swaps(trades * 2)))
    enriched_df = build_enriched_from_sources(sources, None, None)
    table = warehouse.enriched
    plan = executed_plan(
        enriched_df.sortWithinPartitions(table.partition, *table.sort_by)
    )
    assert (plan.count("Sort ["), plan.count("HashAggregate")) == (3, 0)
    assert values(enriched_df, "mev_type") == list("BBBSSS")


@pytest.mark.parametrize("query", [wallet_fifo_profit, wallet_sessions])
def test_window_queries_without_hot_keys_shuffle_once(spark, sample, query):
    assert count_shuffles(executed_plan(query(spark, sample))) == 1


def test_shards_are_balanced_and_span_few_dates_despite_time_skew(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 15_000)
    offset_secs = when(col("id") % 3 == 0, floor(col("id") / 3) % 300).otherwise(
        col("id") * 3
    )
    block_time = lit(NOON.isoformat()).cast("timestamp_ntz") + make_dt_interval(
        secs=offset_secs
    )
    df = spark.range(300_000).select(block_time.alias("block_time"))

    (layout,) = plan_time_layouts(df)
    partition_stats = (
        layout.arrange(df)
        .groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), count_distinct(day("block_time")).alias("dates"))
        .collect()
    )
    assert len(partition_stats) == layout.shards >= 20
    assert max(stats.rows for stats in partition_stats) < 1.5 * 300_000 / layout.shards
    assert max(stats.dates for stats in partition_stats) <= 2


def test_shard_count_scales_with_row_count_and_width(spark, monkeypatch):
    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    block_time = lit(NOON.isoformat()).cast("timestamp_ntz") + make_dt_interval(
        secs=col("id")
    )

    def count_shards_per_core(rows_per_core: int, num_extra_columns: int = 0) -> float:
        extra_columns = [
            col("id").alias(f"number_{i}") for i in range(num_extra_columns)
        ]
        df = spark.range(cores * rows_per_core).select(
            block_time.alias("block_time"), *extra_columns
        )
        (layout,) = plan_time_layouts(df)
        return layout.shards / cores

    with temporary_settings(spark, {SHARD_SIZE_SETTING: "8k"}):
        assert [count_shards_per_core(1024), count_shards_per_core(10 * 1024)] == [
            1,
            10,
        ]
        assert count_shards_per_core(1024, num_extra_columns=3) == 4


@pytest.mark.parametrize(
    "spelled", ["1073741824", "1073741824b", "1048576k", "1024MB", " 1g "]
)
def test_get_setting_bytes_parses_size_formats(spark, spelled):
    with temporary_settings(spark, {SHARD_SIZE_SETTING: spelled}):
        assert get_setting_bytes(spark, SHARD_SIZE_SETTING) == 2**30


def test_skew_from_duplicates_disables_sharding_only_for_affected_date(
    spark, source_of
):
    front, victim, back = block("bot:B victim:B bot:S")
    next_day = block("bot:S victim:S bot:B", block_time=at(days=1))
    source = source_of(**with_swaps([front, *[victim] * 30_000, back, *next_day]))

    trades = read_trades(spark, source)
    layouts = [
        (layout.shards, layout.arrange(trades).count())
        for layout in plan_time_layouts(trades)
    ]
    assert layouts == [(2, 3), (None, 30_002)]
    assert values(mev_flags(spark, source), "mev_type") == list("BBBSSS")
    post_union_plan, _ = executed_plan(mev_flags(spark, source)).split("Union")
    assert count_shuffles(post_union_plan) == 0


def test_scans_apply_time_filter_pushdown_and_column_pruning(spark, sample):
    slice_df = read_trades(spark, sample).where(
        in_period("block_time", NOON, at(minutes=5))
    )
    pushed_filters = re.search(
        r"PushedFilters: \[.*?\]", executed_plan(slice_df)
    ).group()
    assert (
        "GreaterThanOrEqual(block_time" in pushed_filters
        and "LessThan(block_time" in pushed_filters
    )

    launch_plan = executed_plan(first_swaps(read_swaps(spark, sample)))
    schema_match = re.search(r"ReadSchema: struct<(.*)>", launch_plan)
    assert re.findall(r"(\w+):", schema_match.group(1)) == [
        "block_time",
        "base_coin",
        "quote_coin",
    ]


def test_enriched_table_has_few_files_per_partition_and_is_pruned_by_date(
    spark, sample, warehouse
):
    backfill(Sources.from_folder(spark, sample), warehouse)
    assert (
        max(
            Counter(
                file.parent for file in data_files(warehouse.enriched.path)
            ).values()
        )
        <= 2
    )
    input_files = read_enriched_between(warehouse, NOON, at(minutes=5)).inputFiles()
    assert input_files and all(
        "block_date_utc=2025-02-20" in file for file in input_files
    )


def test_resumed_run_scans_only_swaps_ingested_since_last_run(spark, sample):
    def get_lower_bounds(start, is_resumed: bool) -> list[str]:
        swaps = unseen_swaps(
            Sources.from_folder(spark, sample), start, start + RUN_DELAY, is_resumed
        )
        return re.findall(r"GreaterThan\(ingested_at,(.*?)\)", executed_plan(swaps))

    assert get_lower_bounds(NOON, is_resumed=True) == ["2025-02-20T12:05"]
    assert (
        get_lower_bounds(NOON, is_resumed=False)
        == get_lower_bounds(at(hours=12), is_resumed=True)
        == []
    )


def test_run_reads_dictionary_table_once(spark, sample, warehouse):
    sources = Sources.from_folder(spark, sample)
    run_due_slices(sources, warehouse, at(hours=3, minutes=5))
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        run_due_slices(sources, warehouse, at(hours=3, minutes=10))
    assert [call.args[0].path for call in read_spy.call_args_list].count(
        warehouse.dictionary.path
    ) == 1
