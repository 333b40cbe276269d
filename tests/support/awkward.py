"""Generate a small, dense synthetic test dataset with deliberately corrupted records.

A few wallets and coins are concentrated in a few blocks, so ties, fan-outs and overlapping sandwich
attacks are common. Values include the 64-bit integer limits, and timestamps cover boundary cases,
including a daylight-saving gap. Rows are ingested early, exactly at their run time, or days late.
"""

import random
from datetime import datetime, timedelta

from swapflow.functions.amounts import NATIVE_MINT
from swapflow.functions.times import DAY, EPOCH, MICROSECOND, MINUTE, RUN_DELAY, SLICE
from tests.support.rows import (
    make_bar,
    make_listing,
    mirror_swap,
    page,
    make_swap,
    make_trade,
)

SMALLEST, LARGEST = -(2**63), 2**63 - 1

_ANCHORS = [
    datetime(2025, 2, 13, 23, 55),
    datetime(2025, 2, 20, 15),
    datetime(2025, 2, 20, 23, 59, 59),
    datetime(2025, 2, 25, 8),
    datetime(2025, 3, 9, 2, 30),
]
_SECONDS = [
    0,
    0,
    0.25,
    1,
    5,
    6,
    60,
    61,
    299,
    300,
    600,
    601,
    1800,
    2401,
    3600,
    3601,
    5401,
    21600,
]
_COINS = ["coin", "Coin", "coin ", "çoin", "🪙", "", *(f"coin{i}" for i in range(8))]
_WALLETS = ["ann", "Ann", "bob", "", "ＺＯＥ", "😀"]


def generate_edge_case_tables(
    seed: int = 0, n_blocks: int = 260
) -> dict[str, list[dict]]:
    """Generate all five raw tables in the format expected by `write_source`."""
    rng = random.Random(seed)
    trades = [trade for _ in range(n_blocks) for trade in _generate_block(rng)]
    swaps = [swap for trade in trades for swap in _generate_swaps(rng, trade)]
    listings = [
        make_listing(
            coin, rng.choice(_ANCHORS) - timedelta(days=rng.choice([0, 1, 7, 400]))
        )
        for coin in rng.choices([*_COINS[:5], "dormant"], k=7)
    ]
    decimals = [
        {
            "coin": rng.choice(_COINS),
            "decimals": rng.choice([0, 6, 9, 9, 18, 19, -1, None]),
        }
        for _ in range(20)
    ]
    return {
        "trades": _simulate_ingestion(rng, trades),
        "swaps": _simulate_ingestion(rng, swaps),
        "price_pages": _generate_price_pages(rng),
        "first_trades": listings,
        "token_decimals": decimals,
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, rate: float = 0.08):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_amount(rng: random.Random, typical_values: list[int]) -> int | None:
    value = rng.choice(typical_values)
    return _maybe_edge_case(rng, value, [None, 0, -value, SMALLEST, LARGEST], rate=0.15)


def _generate_block(rng: random.Random) -> list[dict]:
    anchor_idx = rng.randrange(len(_ANCHORS))
    block_time = _ANCHORS[anchor_idx] + timedelta(seconds=rng.choice(_SECONDS))
    slot = _maybe_edge_case(
        rng, int((block_time - _ANCHORS[0]).total_seconds() * 2.5), [0, -5, 255, 256]
    )
    coins = _COINS[: 6 + 2 * anchor_idx]
    coin = rng.choice(coins)
    wallets = rng.sample(_WALLETS, 3)
    tx_idx = rng.choice([0, 10, 20, 30, 40, 60, 61, 62, 63, 126, -3])
    pattern = rng.choice(
        ["0B 1B 0S", "0S 1S 0B", "0B 1B 2S", "0B 1B 0S 2S 0B", "0B 1B 2B 0S"]
    )
    trades = []
    for wallet_idx, direction in pattern.split():
        tx_idx += _maybe_edge_case(rng, 1, [0, 2])
        signature = _maybe_edge_case(
            rng, f"sig{rng.getrandbits(32)}", ["reused"], rate=0.02
        )
        for side in _maybe_edge_case(rng, direction, ["BS", "BB", "SSB"]):
            trades.append(
                make_trade(
                    signature,
                    block_time=block_time,
                    signing_wallet=wallets[int(wallet_idx)],
                    coin=_maybe_edge_case(rng, coin, coins, rate=0.03),
                    slot=slot,
                    tx_idx=_maybe_edge_case(
                        rng, tx_idx, [SMALLEST, LARGEST], rate=0.02
                    ),
                    direction=_maybe_edge_case(
                        rng, side, [None, "", "b", "S "], rate=0.04
                    ),
                    coin_amount=_random_amount(
                        rng, [10_000, 10_000, 10_100, 10_101, 9_900, 10**18]
                    ),
                    lamports=_random_amount(rng, [999_999_999, 10**9, 7, 25 * 10**9]),
                    provided_gas_fee=_random_amount(rng, [1000, 54_321, 10**6]),
                    provided_gas_limit=_random_amount(rng, [120_000, 200_000]),
                    fee=_random_amount(rng, [5000, 5001, 80_000]),
                    consumed_gas=_random_amount(rng, [40_000, 60_000]),
                )
            )
    return trades


def _generate_swaps(rng: random.Random, trade: dict) -> list[dict]:
    base_balances = [10**6, 3 * 10**6, 10**18]
    quote_balances = [2 * 10**9, 2 * 10**9 + 1, 10**10, 10**12]
    swaps = []
    for _ in range(_maybe_edge_case(rng, 1, [0, 0, 2])):
        swap = make_swap(
            trade,
            market_id=_maybe_edge_case(
                rng, f"pool of {trade['coin']}", ["shared", "thin", "rare"]
            ),
            quote_coin=_maybe_edge_case(
                rng, NATIVE_MINT, ["stable", trade["coin"]], rate=0.03
            ),
            base_pool_balance_before=_random_amount(rng, base_balances),
            base_pool_balance_after=_random_amount(rng, base_balances),
            quote_pool_balance_before=_random_amount(rng, quote_balances),
            quote_pool_balance_after=_random_amount(rng, quote_balances),
        )
        pairs = [(NATIVE_MINT, NATIVE_MINT), ("far", "stable"), ("island", "reef")]
        if pair := _maybe_edge_case(rng, None, pairs, rate=0.02):
            swap["base_coin"], swap["quote_coin"] = pair
        swaps.append(mirror_swap(swap) if rng.random() < 0.4 else swap)
    return swaps


def _simulate_ingestion(rng: random.Random, records: list[dict]) -> list[dict]:
    rows = []
    for record in records:
        block_time = record["block_time"]
        run_time = block_time - (block_time - EPOCH) % SLICE + RUN_DELAY
        edge_case_times = [
            run_time,
            run_time + MICROSECOND,
            run_time + SLICE,
            block_time + 2 * DAY,
            block_time - 9 * DAY,
        ]
        for _ in range(_maybe_edge_case(rng, 1, [2, 3])):
            ingested_at = _maybe_edge_case(
                rng, record["ingested_at"], edge_case_times, rate=0.2
            )
            rows.append(record | {"ingested_at": ingested_at})
    rng.shuffle(rows)
    return rows


def _generate_price_pages(rng: random.Random) -> list[dict]:
    def generate_bar(bar_time: datetime) -> list | str | int | dict | None:
        edge_case_closes = [None, "", "n/a", "NaN", "1e999", 150, "2d"]
        close = _maybe_edge_case(
            rng, f"{rng.uniform(100, 200):.4f}", edge_case_closes, rate=0.3
        )
        bar = make_bar(
            bar_time + _maybe_edge_case(rng, timedelta(0), [timedelta(seconds=30.5)]),
            close,
        )
        bad_timestamp_bars = [
            [timestamp, *bar[1:]] for timestamp in (None, 0.5, str(bar[0]))
        ]
        return _maybe_edge_case(
            rng, bar, [*bad_timestamp_bars, bar[:11], [*bar, 0], str(bar), 7, {}, None]
        )

    minute_offsets = [-60, -61, -1, 0, 1, 5, 10, 30]
    bodies = [
        [generate_bar(anchor + MINUTE * rng.choice(minute_offsets)) for _ in range(9)]
        for anchor in _ANCHORS[1:] * 3
    ]
    bodies += [
        None,
        "",
        " \n",
        "[]",
        "<html>",
        "7",
        '"text"',
        "[[1,2",
        "[] trailing",
        "{}",
        "{",
    ]
    bodies += [
        '{"code":-7,"msg":"\\u00abslow down\\u00bb"}',
        '{"code":"soon","msg":null}',
    ]
    return [
        page(page_number, body, rng.choice(_ANCHORS[:2]))
        for page_number, body in enumerate(bodies)
    ]
