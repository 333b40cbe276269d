"""Tests for sandwich detection, its variants, and profit and loss against hand-computed results."""

import pytest

from swapflow.mev import queries as mev
from swapflow.plans import queries
from tests.support.compare import values
from tests.support.rows import (
    NOON,
    make_bar,
    block,
    page,
    make_swap,
    make_trade,
    with_swaps,
)

BUY_SANDWICH_PATTERN = "bot:B victim:B bot:S"
CHAINED_SANDWICH_PATTERN = "bot:B one:B bot:S two:S bot:B"


def test_sandwich_requires_three_adjacent_trades_matching_pattern(spark, source_of):
    patterns = [
        BUY_SANDWICH_PATTERN,
        "bot:S victim:S bot:B",
        "bot:B victim:B - bot:S",
        "bot:B - victim:B bot:S",
        "bot:B bot:B bot:S",
        "bot:B victim:S bot:S",
        "bot:B victim:B bot:B",
        "bot:B victim:B other:S",
    ]
    trades = [
        row
        for slot, pattern in enumerate(patterns)
        for row in block(pattern, slot=slot)
    ]
    sandwiches = queries.sandwich_detect(spark, source_of(**with_swaps(trades)))
    assert values(sandwiches, "slot", "tx_idx", "mev_type", "attacker", "victim") == [
        (0, 1, "B", "bot", "victim"),
        (1, 1, "S", "bot", "victim"),
    ]


def test_sandwich_requires_same_block_and_same_non_null_pool(spark, source_of):
    cross_block, cross_pool, unmatched = (
        block(BUY_SANDWICH_PATTERN, slot=slot) for slot in (1, 5, 9)
    )
    cross_block[2]["slot"] = 2
    swaps = [make_swap(row) for row in cross_block + cross_pool]
    swaps[-1]["market_id"] = "another pool"
    source = source_of(trades=cross_block + cross_pool + unmatched, swaps=swaps)
    assert queries.sandwich_detect(spark, source).collect() == []


def test_sandwich_is_detected_once_at_any_block_position(spark, source_of):
    start_indices = range(-70, 140)
    trades = [
        row
        for start in start_indices
        for row in block(BUY_SANDWICH_PATTERN, start, slot=start)
    ]
    flagged = queries.mev_flags(spark, source_of(**with_swaps(trades)))
    assert values(
        flagged, "slot", "tx_idx", "mev_transactio_flg", "mev_victim_flg"
    ) == [
        (start, start + offset, *flags)
        for start in start_indices
        for offset, flags in enumerate([(1, 0), (0, 1), (1, 0)])
    ]


def test_shared_leg_is_flagged_once_but_listed_for_both_sandwiches(spark, source_of):
    source = source_of(**with_swaps(block(f"{CHAINED_SANDWICH_PATTERN} bystander:S")))
    expected_flags = [(0, "B"), (1, "B"), (2, "B"), (3, "S"), (4, "S"), (5, "")]
    assert (
        values(queries.mev_flags(spark, source), "tx_idx", "mev_type") == expected_flags
    )
    flags_per_type = queries.mev_flags_per_type(spark, source)
    assert values(flags_per_type, "tx_idx", "mev_type") == sorted(
        [*expected_flags, (2, "S")]
    )
    assert values(
        queries.sandwich_legs(spark, source), "tx_idx", "leg", "dual_role"
    ) == [
        (0, "front", False),
        (2, "back", True),
        (2, "front", True),
        (4, "back", False),
    ]


def test_computes_profit_and_victim_loss_for_buy_sandwich(spark, source_of):
    front, victim, back = block(BUY_SANDWICH_PATTERN)
    victim["coin_amount"] = 10**6
    back |= {"coin_amount": -1_900_000, "lamports": 1_500_000_000, "fee": None}
    prices = [page(1, [make_bar(NOON, "200")])]
    source = source_of(**with_swaps([front, victim, back]), price_pages=prices)

    (profit,) = mev.sandwich_profit(spark, source).collect()
    assert (profit.gross_lamports, profit.tokens_left) == (500_000_000, 100_000)
    assert (profit.net_lamports, profit.net_usdt) == (
        499_995_000,
        pytest.approx(99.999),
    )

    (loss,) = mev.sandwich_victim_loss(spark, source).collect()
    assert loss.fair_output == pytest.approx(4e6 * 0.9975 / 2.9975)
    assert loss.loss_sol == pytest.approx(1 - 10**6 / loss.fair_output)


def test_wide_sandwiches_count_victims_between_consecutive_legs(spark, source_of):
    trades = block("bot:B one:B - seller:S two:B bot:S") + block(
        "bot:B one:B bot:B bot:S", slot=2
    )
    wide_sandwiches = mev.sandwich_wide(spark, source_of(**with_swaps(trades)))
    assert wide_sandwiches.collect() == [
        ("pool of coin", 1, 0, "bot", "B", 5, 2, False)
    ]


def test_split_wallet_sandwich_requires_matching_leg_amounts(spark, source_of):
    matching, mismatched = (
        block("left:B victim:B right:S", slot=slot) for slot in (1, 2)
    )
    mismatched[2]["coin_amount"] += 1
    pairs = mev.sandwich_split_wallets(
        spark, source_of(**with_swaps(matching + mismatched))
    )
    assert values(pairs, "front_wallet", "back_wallet", "sandwiches") == [
        ("left", "right", 1)
    ]


def test_arbitrage_has_inclusive_one_percent_tolerance_and_deducts_fee_once(
    spark, source_of
):
    trades = [
        make_trade(
            signature, direction=direction, coin_amount=tokens, lamports=lamports
        )
        for signature, tokens_sold in (("within", 990), ("beyond", 989))
        for direction, tokens, lamports in (
            ("B", 1000, -100_000),
            ("S", -tokens_sold, 120_000),
        )
    ]
    arbitrages = mev.atomic_arbitrage(spark, source_of(trades=trades))
    assert values(arbitrages, "signature", "net_lamports") == [("within", 15_000)]
