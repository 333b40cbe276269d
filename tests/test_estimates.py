"""Accuracy tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from swapflow.markets.queries import approx_fee_quantiles
from swapflow.wallets import queries as wallets
from tests.support.compare import connect
from tests.support.rows import at, make_trade, write_source


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write far more wallets and bids than a sketch stores exactly, with a heavy hitter at the end."""
    wallet_ids = [f"wallet{i}" for i in range(40_000)] + ["bot"] * 210 + ["keen"] * 90
    trades = [
        make_trade(
            f"sig{i}",
            signing_wallet=wallet,
            coin=f"coin{i % 3}",
            block_time=at(days=i % 2),
            provided_gas_fee=i * i % 99_991,
        )
        for i, wallet in enumerate(wallet_ids)
    ]
    return write_source(tmp_path_factory.mktemp("crowded"), trades=trades)


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(source: str, query: str) -> list[tuple]:
    with connect(source) as connection:
        return connection.sql(query).fetchall()


def test_distinct_wallet_counts_are_within_five_percent_at_every_grain(
    spark, source, warehouse
):
    counts_sql = """SELECT (coin, day), count(DISTINCT signing_wallet)
                FROM (SELECT *, block_time::DATE AS day FROM trades)
                GROUP BY CUBE (coin, day) HAVING count(*) > 0"""
    estimates = wallets.approx_active_wallets(spark, source, warehouse.folder).collect()
    actual = {(row.coin, row.block_date_utc): row.wallets for row in estimates}
    assert actual == pytest.approx(
        dict(run_reference_sql(source, counts_sql)), rel=0.05
    )

    grains = {(True, True): "coin_day", (True, False): "coin", (False, True): "day"}
    for grain, coin, day, _ in estimates:
        assert grain == grains.get((coin is not None, day is not None), "all")


def test_heavy_hitters_include_frequent_and_exclude_infrequent_wallets(spark, source):
    counts = dict(
        run_reference_sql(
            source, "SELECT signing_wallet, count(*) FROM trades GROUP BY ALL"
        )
    )
    row_count = sum(counts.values())
    heavy_hitters = wallets.approx_heavy_wallets(spark, source).collect()
    required = {
        wallet for wallet, count in counts.items() if count >= 0.005 * row_count
    }
    assert required <= {row.signing_wallet for row in heavy_hitters}
    for wallet, estimate, total in heavy_hitters:
        assert total == row_count and counts[wallet] >= 0.0025 * row_count
        assert estimate == pytest.approx(counts[wallet], abs=0.0025 * row_count)


def test_bid_quantiles_are_within_rank_error_bound(spark, source):
    bids_sql = """SELECT date_trunc('hour', block_time), list(bid::DOUBLE ORDER BY bid)
                  FROM (SELECT DISTINCT signature, block_time, abs(provided_gas_fee::HUGEINT) AS bid
                        FROM trades WHERE provided_gas_fee IS NOT NULL)
                  GROUP BY ALL"""
    bids_by_hour = dict(run_reference_sql(source, bids_sql))
    estimates = approx_fee_quantiles(spark, source).collect()
    assert sorted(row.hour_start for row in estimates) == sorted(bids_by_hour)
    for row in estimates:
        bids = bids_by_hour[row.hour_start]
        assert row.bids == len(bids)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert bisect_left(bids, estimate) / len(bids) <= quantile + 0.005
            assert bisect_right(bids, estimate) / len(bids) >= quantile - 0.005


def test_similar_wallets_have_no_false_positives_and_high_recall(spark, source):
    coins_sql = """SELECT signing_wallet, list(DISTINCT coin) AS coins FROM trades
                WHERE direction = 'B' GROUP BY ALL HAVING len(coins) >= 5"""
    coin_sets = sorted(
        (wallet, set(coins)) for wallet, coins in run_reference_sql(source, coins_sql)
    )
    expected = {
        (a, b, len(coins_a & coins_b), len(coins_a & coins_b) / len(coins_a | coins_b))
        for (a, coins_a), (b, coins_b) in combinations(coin_sets, 2)
        if 2 * len(coins_a & coins_b) >= len(coins_a | coins_b)
    }
    actual = wallets.approx_similar_wallets(spark, source).collect()
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected)
