"""Edge-case tests for wallet, token, pool and audit reports, with hand-computed results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from swapflow.audits import queries as audits
from swapflow.definitions import load_definition
from swapflow.functions.amounts import NATIVE_MINT
from swapflow.functions.times import HOUR
from swapflow.markets import queries as markets
from swapflow.sources.tables import read_trades
from swapflow.wallets import queries as wallets
from tests.support.compare import assert_matches_sql, values
from tests.support.rows import (
    NOON,
    at,
    make_bar,
    page,
    make_swap,
    make_trade,
    with_swaps,
)


def test_fifo_matches_sells_to_oldest_lots_and_ignores_later_buys(spark, source_of):
    fills = [
        ("B", 10, 10),
        ("B", 10, 30),
        ("S", 15, 60),
        ("S", 10, 50),
        ("B", 7, 99),
        ("B", 0, 5),
    ]
    trades = [
        make_trade(
            slot=slot, direction=direction, coin_amount=tokens, lamports=sol * 10**9
        )
        for slot, (direction, tokens, sol) in enumerate(fills)
    ]
    source = source_of(trades=[*trades, make_trade(coin="never held", coin_amount=0)])
    assert wallets.wallet_fifo_profit(spark, source).collect() == [
        ("wallet", "coin", 20, 5, 7, 60 + 25, 10 + 30)
    ]


def test_session_splits_only_when_gap_exceeds_30_minutes(spark, source_of):
    trades = [make_trade(block_time=at(seconds=second)) for second in (0, 1800, 3601)]
    sessions = wallets.wallet_sessions(
        spark, source_of(trades=[*trades, make_trade(coin="other")])
    )
    assert values(sessions, "session_start", "session_end", "trades", "coins") == [
        (NOON, at(seconds=1800), 3, 2),
        (at(seconds=3601), at(seconds=3601), 1, 1),
    ]


def test_wash_trade_requires_later_block_within_one_minute(spark, source_of):
    sells = {"washed": (2, 60), "too slow": (2, 61), "same block": (1, 0)}
    trades = [make_trade(coin=coin) for coin in sells] + [
        make_trade(
            coin=coin,
            direction="S",
            tx_idx=1,
            slot=slot,
            block_time=at(seconds=seconds),
        )
        for coin, (slot, seconds) in sells.items()
    ]
    round_trips = wallets.wash_round_trips(spark, source_of(trades=trades))
    assert values(round_trips, "coin", "wash_share") == [("washed", 1)]


@pytest.mark.usefixtures("tiny_limits")
def test_rings_match_sql_with_mixed_small_and_large_buyer_groups(spark, source_of):
    rng = random.Random(4)
    bots = [f"bot{n}" for n in range(8)]
    traders = [f"person{n}" for n in range(30)]
    buyer_groups = [bots + rng.sample(traders, rng.choice([0, 9])) for _ in range(7)]
    buyer_groups += [
        rng.sample(traders + bots[:2], rng.choice([2, 3, 3, 5])) for _ in range(50)
    ]
    trades = [
        make_trade(signing_wallet=wallet, coin=f"coin{slot % 20}", slot=slot)
        for slot, buyers in enumerate(buyer_groups)
        for wallet in buyers
    ]
    source = source_of(trades=trades)
    assert_matches_sql(
        wallets.wallet_rings(spark, source), load_definition("wallet_rings"), source
    )


def test_large_buyer_group_forms_one_ring_without_enumerating_pairs(spark, source_of):
    bots = [f"bot{i:05}" for i in range(20_000)]
    trades = [
        make_trade(signing_wallet=wallet, coin=coin)
        for wallet in bots
        for coin in "abc"
    ]
    rings = wallets.wallet_rings(spark, source_of(trades=trades))
    assert Counter(values(rings, "ring_id", "ring_size", "links")) == {
        (bots[0], len(bots), len(bots) - 1): len(bots)
    }


def test_rotation_rank_matches_reference_pagerank(spark, awkward):
    trades_by_wallet = defaultdict(set)
    for row in read_trades(spark, awkward).where("direction IN ('B', 'S')").collect():
        trade = row.block_time, row.slot, row.tx_idx, row.direction == "B", row.coin
        trades_by_wallet[row.signing_wallet].add(trade)
    edges = [
        (sold, bought)
        for trades in trades_by_wallet.values()
        for (prev_time, *_, was_buy, sold), (time, *_, is_buy, bought) in pairwise(
            sorted(trades)
        )
        if is_buy and not was_buy and sold != bought and time - prev_time <= HOUR
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    scores = dict.fromkeys(out_degree | in_degree, 0.0)
    for _ in range(200):
        inflow = Counter()
        for sold, bought in edges:
            inflow[bought] += 0.85 * scores[sold] / out_degree[sold]
        scores = {
            coin: inflow[coin] + (1 - inflow.total()) / len(scores) for coin in scores
        }

    assert sorted(markets.token_rotation_rank(spark, awkward).collect()) == [
        (coin, in_degree[coin], out_degree[coin], pytest.approx(score, rel=1e-3))
        for coin, score in sorted(scores.items())
    ]


def test_rolling_window_excludes_trade_exactly_one_hour_old(spark, source_of):
    trades = [make_trade(block_time=at(minutes=minute)) for minute in (30, 89, 90, 300)]
    rolling = markets.token_rolling_volume(spark, source_of(trades=trades))
    assert [count for _, count in values(rolling, "block_time", "trades_1h")] == [
        1,
        2,
        2,
        1,
    ]


def test_routes_use_fewest_hops_and_break_ties_by_smallest_neighbour(spark, source_of):
    pools = [
        ("a", NATIVE_MINT, 10),
        ("b", NATIVE_MINT, 7),
        ("c", "b", 5),
        ("c", "a", 2),
    ]
    swaps = [
        make_swap(
            make_trade(coin=base),
            quote_coin=quote,
            quote_pool_balance_after=rate * 2_000_000,
        )
        for base, quote, rate in [*pools, ("d", "c", 3), ("island", "reef", 1)]
    ]
    assert sorted(
        markets.token_route_prices(spark, source_of(swaps=swaps)).collect()
    ) == [
        (NATIVE_MINT, 0, None, 1),
        ("a", 1, NATIVE_MINT, 10),
        ("b", 1, NATIVE_MINT, 7),
        ("c", 2, "a", 20),
        ("d", 3, "c", 60),
        ("island", None, None, None),
        ("reef", None, None, None),
    ]


def test_idle_pool_is_forward_filled_and_repriced_on_later_trading_days(
    spark, source_of
):
    source = source_of(
        **with_swaps([make_trade(), make_trade(coin="later", block_time=at(days=3))]),
        price_pages=[
            page(1, [make_bar(at(days=3), "50"), make_bar(at(days=3, hours=1), "10")])
        ],
    )
    daily = markets.pool_liquidity_daily(spark, source)
    assert values(daily, "market_id", "idle_days", "liquidity_usdt") == [
        ("pool of coin", 0, None),
        ("pool of coin", 3, 60),
        ("pool of later", 0, 60),
    ]


def test_liquidity_pull_requires_drop_of_at_least_80_percent(spark, source_of):
    balances = {"pulled": 2 * 10**9, "nearly": 2 * 10**9 + 1}
    swaps = [
        make_swap(make_trade(coin=coin), quote_pool_balance_after=10**10)
        for coin in balances
    ] + [
        make_swap(
            make_trade(coin=coin, block_time=at(days=1)),
            quote_pool_balance_before=lamports,
        )
        for coin, lamports in balances.items()
    ]
    alerts = markets.liquidity_pull_alerts(spark, source_of(swaps=swaps))
    assert values(alerts, "coin", "previous_time", "drop_share") == [
        ("pulled", NOON, 0.8)
    ]


def test_outage_spans_empty_slices_and_ends_at_healthy_slice(spark, source_of):
    late_minutes = [0, 1, 20, 30, 31]
    trades = [
        make_trade(block_time=at(minutes=minute), ingested_at=at(hours=2))
        for minute in late_minutes
    ]
    source = source_of(trades=[*trades, make_trade(block_time=at(minutes=25))])
    assert audits.loader_outages(spark, source).collect() == [
        ("trades", NOON, at(minutes=25), 3, 3, at(hours=2))
    ]
