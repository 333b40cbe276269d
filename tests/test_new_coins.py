"""Tests for new coin detection when the known-coins table appears broadcastable but is too large."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from swapflow.functions.times import is_late
from swapflow.jobs.backfill import backfill, rebuild_date
from swapflow.jobs.corrections import merge_late_rows
from swapflow.jobs.queries import enriched_table_checks
from swapflow.plans import first_trades
from swapflow.plans.first_trades import FIRST_TIME, unlisted
from swapflow.session import temporary_settings
from swapflow.sources.tables import Sources
from tests.support.compare import executed_plan, values
from tests.support.rows import NOON, at, make_listing, make_trade, with_swaps

LISTED_AT = at(days=-9)
LATE_SWAP_AT = at(hours=-1)
EXPECTED_FIRST_SEEN_TIMES = [
    ("new", LATE_SWAP_AT),
    ("new", LATE_SWAP_AT),
    ("old", LISTED_AT),
]


@pytest.fixture(autouse=True)
def nothing_proves_small(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def source(source_of) -> str:
    trades = [
        make_trade("listed", coin="old"),
        make_trade("on time", coin="new"),
        make_trade(
            "late", coin="new", block_time=LATE_SWAP_AT, ingested_at=at(hours=5)
        ),
    ]
    return source_of(
        **with_swaps(trades), first_trades=[make_listing("old", LISTED_AT)] * 2
    )


@contextmanager
def expecting_swaps_reduced_before_the_join() -> Iterator[None]:
    """Assert that the block looks up swap coins once, aggregating by coin before the sort-merge join."""
    plan_nodes = []

    def spy_unlisted(coins, listed):
        if any("swaps.parquet" in file for file in coins.inputFiles()):
            plan = executed_plan(unlisted(coins, listed))
            plan_nodes.append(re.findall("SortMergeJoin|partial_min", plan))
        return unlisted(coins, listed)

    with patch.object(first_trades, "unlisted", spy_unlisted):
        yield
    assert plan_nodes == [["SortMergeJoin", "partial_min"]]


def test_unlisted_preserves_duplicate_and_null_coins(spark):
    rows = [(1, "old"), (2, "new"), (2, "new"), (3, None)]
    coins = spark.createDataFrame(rows, "number int, coin string")
    listed = spark.createDataFrame([("old",), ("old",), (None,)], "coin string")
    result = unlisted(coins, listed)
    assert values(result, *result.columns) == [(None, 3), ("new", 2), ("new", 2)]


def test_enriched_table_checks_avoid_sorting_swaps_by_coin(spark, source, warehouse):
    with expecting_swaps_reduced_before_the_join():
        checks = enriched_table_checks(spark, source, warehouse.folder)
    assert ("has_first_trade", 3, 0) in values(
        checks, "check_name", "checked", "violations"
    )
    assert (
        values(warehouse.enriched.read(), "coin", FIRST_TIME)
        == EXPECTED_FIRST_SEEN_TIMES
    )


def test_backfill_and_rebuild_avoid_sorting_swaps_by_coin(spark, source, warehouse):
    sources = Sources.from_folder(spark, source)
    with expecting_swaps_reduced_before_the_join():
        backfill(sources.where(~is_late()), warehouse)
        rebuild_date(sources, warehouse, NOON.date())
    assert (
        values(warehouse.enriched.read(), "coin", FIRST_TIME)
        == EXPECTED_FIRST_SEEN_TIMES
    )


def test_merge_late_rows_avoids_sorting_swaps_by_coin(spark, source, warehouse):
    sources = Sources.from_folder(spark, source)
    backfill(sources.where(~is_late()), warehouse)
    with expecting_swaps_reduced_before_the_join():
        merge_late_rows(sources, warehouse)
    assert (
        values(warehouse.enriched.read(), "coin", FIRST_TIME)
        == EXPECTED_FIRST_SEEN_TIMES
    )
