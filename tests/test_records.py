"""Tests for normalization, deduplication, trade-swap joins and metrics against hand-computed results."""

from datetime import date, datetime

import pytest

from swapflow.plans import queries
from swapflow.plans.records import distinct_trades
from swapflow.sources.tables import read_trades
from tests.support.compare import values
from tests.support.rows import (
    NOON,
    at,
    make_bar,
    mirror_swap,
    page,
    make_swap,
    make_trade,
    with_swaps,
)


def test_swap_normalizes_identically_whichever_side_is_native(spark, source_of):
    swap = make_swap(make_trade())
    source = source_of(
        swaps=[swap, mirror_swap(swap), swap | {"ingested_at": at(hours=1)}]
    )
    assert queries.swap_normalize(spark, source).collect() == [
        (
            "sig",
            NOON,
            "pool of coin",
            "coin",
            "B",
            2 * 10**9,
            3 * 10**9,
            4 * 10**6,
            2 * 10**6,
        )
    ]


def test_swap_direction_is_null_for_non_native_pair_or_invalid_code(spark, source_of):
    swaps = [
        make_swap(make_trade("two tokens"), quote_coin="stable"),
        make_swap(make_trade("lower case", direction="b")),
        mirror_swap(make_swap(make_trade("empty", direction=""))),
    ]
    normalized = queries.swap_normalize(spark, source_of(swaps=swaps))
    assert values(normalized, "coin", "direction") == [("coin", None)] * 3


def test_deduplication_ignores_only_ingestion_time(spark, source_of):
    trades = [
        make_trade(fee=None),
        make_trade(fee=None, ingested_at=at(hours=1)),
        make_trade(),
    ]
    deduplicated = queries.trade_dedup(spark, source_of(trades=trades))
    assert values(
        deduplicated, "fee", "copies", "first_ingested_at", "last_ingested_at"
    ) == [
        (None, 2, at(seconds=1), at(hours=1)),
        (5000, 1, at(seconds=1), at(seconds=1)),
    ]


def test_deduplication_key_distinguishes_null_positions_and_field_boundaries(
    spark, source_of
):
    trades = [
        make_trade(fee=None, consumed_gas=7),
        make_trade(fee=7, consumed_gas=None),
        make_trade(direction=None),
        make_trade(direction=""),
        make_trade(signing_wallet="ab", coin="c"),
        make_trade(signing_wallet="a", coin="bc"),
    ]
    raw_df = read_trades(spark, source_of(trades=trades * 2))
    assert distinct_trades(raw_df, "slot").count() == len(trades)


def test_time_columns_handle_date_rollover_and_ignore_session_time_zone(
    spark, source_of
):
    evening = datetime(2025, 2, 14, 22, 30, 59, 9)
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    source = source_of(
        trades=[make_trade(block_time=evening), make_trade(block_time=new_york_dst_gap)]
    )
    times = queries.trade_time_columns(spark, source)
    assert values(times, "block_date_utc", "block_date_gtm3", "minute_utc") == [
        (date(2025, 2, 14), date(2025, 2, 15), datetime(2025, 2, 14, 22, 30)),
        (date(2025, 3, 9), date(2025, 3, 9), new_york_dst_gap),
    ]
    assert values(times, "time_utc_text", "time_gtm3_text") == [
        ("2025-02-14 22:30:59", "2025-02-15 01:30:59"),
        ("2025-03-09 02:30:00", "2025-03-09 05:30:00"),
    ]


def test_trade_swap_join_returns_all_matches_and_keeps_unmatched_trades(
    spark, source_of
):
    routed = make_trade("routed")
    unmatched = make_trade("alone")
    null_direction = make_trade("null", direction=None)
    swaps = [
        make_swap(routed, market_id="one"),
        make_swap(routed, market_id="two"),
        make_swap(unmatched, direction="S"),
        make_swap(unmatched, base_coin="Coin"),
        make_swap(unmatched, block_time=at(seconds=1)),
        make_swap(null_direction),
    ]
    source = source_of(trades=[routed, routed, unmatched, null_direction], swaps=swaps)
    assert values(queries.trade_swap_join(spark, source), "signature", "market_id") == [
        ("alone", None),
        ("null", None),
        ("routed", "one"),
        ("routed", "two"),
    ]


def test_best_match_resolves_join_fan_out_for_split_order(spark, source_of):
    large = make_trade()
    small = make_trade(coin_amount=10, lamports=-5)
    small_swap_balances = {
        "base_pool_balance_after": 3_999_990,
        "quote_pool_balance_after": 2_000_000_005,
    }
    swaps = [
        make_swap(large, market_id="deep"),
        make_swap(small, market_id="thin", **small_swap_balances),
    ]
    source = source_of(
        trades=[large, small, make_trade("alone", lamports=-1)], swaps=swaps
    )
    best_matches = queries.trade_best_match(spark, source)
    assert values(
        best_matches, "lamports", "market_id", "candidates", "amounts_agree"
    ) == [
        (-(10**9), "deep", 2, True),
        (-5, "thin", 2, True),
        (-1, None, 0, False),
    ]


def test_computes_metrics_for_buy_trade(spark, source_of):
    tables = with_swaps([make_trade(block_time=at(seconds=59))])
    source = source_of(**tables, price_pages=[page(1, [make_bar(NOON, "100")])])
    expected = {
        "coin_amount": 2,
        "sol_amount": 1,
        "fee": 5e-6,
        "quote_pool_balance_before": 4,
        "base_pool_balance_after": 3,
        "price_before_deal": 0.5,
        "price_after_deal": 1.5,
        "slippage_perc": 2,
        "usdt_amount": 100,
        "liquidity_before": 400,
        "liquidity_after": 600,
    }
    (row,) = queries.trade_metrics(spark, source).select(*expected).collect()
    assert row.asDict() == pytest.approx(expected)


def test_missing_operands_and_zero_divisors_yield_nulls_without_dropping_rows(
    spark, source_of
):
    drained = make_trade("drained")
    unpriced = make_trade("unpriced", block_time=at(minutes=1))
    source = source_of(
        trades=[drained, unpriced, make_trade("unmatched", consumed_gas=-(2**63))],
        swaps=[make_swap(drained, base_pool_balance_before=0), make_swap(unpriced)],
        price_pages=[page(1, [make_bar(NOON, "100")])],
    )
    columns = ["slippage_perc", "usdt_amount", "liquidity_before", "consumed_gas"]
    assert values(queries.trade_metrics(spark, source), "signature", *columns) == [
        ("drained", None, 100, None, 50_000),
        ("unmatched", None, 100, None, None),
        ("unpriced", 2, None, None, 50_000),
    ]
