"""Tests for appending to, merging and replaying the first-trade dictionary."""

import pytest

from swapflow.jobs.queries import first_trades_append, first_trades_merge
from swapflow.plans.first_trades import FIRST_TIME
from swapflow.plans.queries import first_trades_replay
from tests.support.compare import data_files, values
from tests.support.rows import (
    NOON,
    at,
    make_listing,
    mirror_swap,
    make_swap,
    make_trade,
)


def make_coin_swap(coin: str, **overrides) -> dict:
    return make_swap(make_trade(coin=coin, **overrides))


@pytest.fixture
def source(source_of) -> str:
    swaps = [
        make_coin_swap("new"),
        mirror_swap(make_coin_swap("new", block_time=at(hours=-1), direction=None)),
        make_coin_swap("old"),
        make_coin_swap("Old"),
        make_coin_swap("postdated"),
    ]
    listings = [
        make_listing("old", at(days=-90)),
        make_listing("old", at(days=-9)),
        make_listing("postdated", at(days=1)),
    ]
    return source_of(swaps=swaps, first_trades=listings)


def test_append_inserts_only_new_coins_and_is_idempotent(spark, source, warehouse):
    appended = first_trades_append(spark, source, warehouse.folder)
    assert values(appended, "coin", FIRST_TIME) == [
        ("Old", NOON),
        ("new", at(hours=-1)),
    ]

    assert first_trades_append(spark, source, warehouse.folder).collect() == []
    assert values(warehouse.dictionary.read(), "coin", FIRST_TIME) == [
        ("Old", NOON),
        ("new", at(hours=-1)),
        ("old", at(days=-90)),
        ("old", at(days=-9)),
        ("postdated", at(days=1)),
    ]


def test_merge_keeps_earliest_row_per_coin_and_rerun_is_noop(spark, source, warehouse):
    outcomes = first_trades_merge(spark, source, warehouse.folder)
    assert values(outcomes, "coin", FIRST_TIME, "outcome", "listed_rows") == [
        ("Old", NOON, "inserted", 0),
        ("new", at(hours=-1), "inserted", 0),
        ("old", at(days=-90), "kept", 2),
        ("postdated", NOON, "corrected", 1),
    ]
    stored_df = warehouse.dictionary.read()
    assert values(stored_df, "coin", FIRST_TIME) == values(outcomes, "coin", FIRST_TIME)

    files_before = data_files(warehouse.dictionary.path)
    assert set(
        values(first_trades_merge(spark, source, warehouse.folder), "outcome")
    ) == {"kept"}
    assert data_files(warehouse.dictionary.path) == files_before


def test_replay_uses_only_swaps_visible_to_each_run(spark, source_of):
    last_run_of_date = at(hours=12, minutes=5)
    swaps = [
        make_coin_swap("overtaken"),
        make_coin_swap("overtaken", block_time=at(hours=-1), ingested_at=at(hours=1)),
        make_coin_swap("at midnight", block_time=at(hours=-12)),
        make_coin_swap("just in time", ingested_at=last_run_of_date),
        make_coin_swap(
            "never seen", ingested_at=at(hours=12, minutes=5, microseconds=1)
        ),
    ]
    replayed = first_trades_replay(spark, source_of(swaps=swaps))
    assert values(replayed, "coin", FIRST_TIME, "registered_at", "missed_earlier") == [
        ("at midnight", at(hours=-12), at(hours=-12, minutes=10), False),
        ("just in time", NOON, last_run_of_date, False),
        ("overtaken", NOON, at(minutes=5), True),
    ]
