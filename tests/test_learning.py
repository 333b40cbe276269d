"""Tests for the ML models, evaluated on held-out data."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array

from swapflow.definitions import load_definition
from swapflow.learning import queries
from swapflow.learning.launch_survival import features, build_launch_examples
from swapflow.learning.lookalikes import cluster_similar_profiles
from swapflow.learning.segments import FEATURES
from swapflow.learning.victim_risk import victim_risk
from swapflow.plans.first_trades import first_swaps
from swapflow.plans.queries import mev_flags
from swapflow.session import run_concurrently
from swapflow.sources.tables import read_swaps, read_trades
from swapflow.storage.scratch import materialize
from tests.support.compare import assert_matches_sql, assert_same_rows, values
from tests.support.rows import at, block, make_dataframe, make_trade, with_swaps
from tests.support.shards import expecting_small_shards


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history(request, data_dir) -> str:
    return str(data_dir / request.param)


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels == 1, np.newaxis] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def test_victim_risk_meets_holdout_auc_and_is_calibrated(spark, history, warehouse):
    scored = queries.learn_victim_risk(spark, history, warehouse.folder)
    labels, risks = np.array(values(scored, "label", "risk")).T
    assert area_under_roc(labels, risks) >= 0.65
    assert 0.5 <= risks.mean() / labels.mean() <= 2
    assert len(list(Path(warehouse.path("models", "victim_risk")).iterdir())) == 1


def test_victim_risk_shards_respect_partition_size_limit(spark, sample):
    baseline = queries.learn_victim_risk(spark, sample)
    with expecting_small_shards(spark):
        scored = queries.learn_victim_risk(spark, sample)
    assert_same_rows(scored, baseline)


def test_victim_risk_scores_all_holdout_rows_without_post_trade_leakage(
    spark, sample, warehouse
):
    flagged = materialize(mev_flags(spark, sample))
    start = date(2025, 2, 24)
    scored = victim_risk(flagged, warehouse, start)
    expected_sql = f"""
        SELECT signature, market_id, max(mev_victim_flg) AS label FROM ({load_definition("mev_flags")})
        WHERE market_id IS NOT NULL GROUP BY ALL HAVING min(block_time) >= '{start}'
    """
    assert_matches_sql(scored.drop("risk"), expected_sql, sample)

    leaky_columns = dict.fromkeys(
        ["native_after", "token_after"], 1 + 10**12 * flagged.mev_victim_flg
    )
    assert_same_rows(
        victim_risk(flagged.withColumns(leaky_columns), warehouse, start), scored
    )


def test_launch_survival_meets_holdout_auc(spark, history):
    scored = queries.learn_launch_survival(spark, history)
    assert area_under_roc(*np.array(values(scored, "label", "score")).T) >= 0.7


def test_trades_after_feature_window_affect_only_the_label(spark, source_of):
    opening_trades = [
        make_trade(coin=coin, block_time=at(seconds=second))
        for coin in ("fades", "lasts")
        for second in (0, 600)
    ]
    later_trades = [
        make_trade(coin="fades", block_time=at(hours=6, seconds=-1)),
        make_trade(coin="lasts", block_time=at(seconds=601), signing_wallet="whale"),
        make_trade(coin="lasts", block_time=at(hours=6)),
        make_trade(coin="too young", block_time=at(days=1)),
    ]
    source = source_of(**with_swaps(opening_trades + later_trades))
    swaps = read_swaps(spark, source)
    examples = build_launch_examples(
        read_trades(spark, source), swaps, first_swaps(swaps)
    )
    feature_array = array(*features().values()).alias("inputs")
    non_survivor, survivor = (
        examples.select("coin", "label", feature_array).orderBy("coin").collect()
    )
    assert (non_survivor.label, survivor.label) == (0, 1)
    assert non_survivor.inputs == survivor.inputs


def test_segments_are_compact_and_assign_wallets_to_nearest_centroid(spark, history):
    rows = np.array(
        values(queries.learn_wallet_segments(spark, history), *FEATURES, "segment")
    )
    points = rows[:, :-1] / rows[:, :-1].std(axis=0)
    segments = rows[:, -1].astype(int)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * points.size
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


def make_sandwich_legs(
    rng: random.Random, wallet_pairs: list[tuple[str, str]], bid: int, hour: int
) -> list[dict]:
    """Generate 20 sandwiches per (front, back) wallet pair from shared fee, time and coin distributions."""
    return [
        row
        for front, back in wallet_pairs * 20
        for row in block(
            f"{front}:B victim:B {back}:S",
            slot=rng.getrandbits(40),
            coin=f"coin{rng.randrange(20)}",
            block_time=at(hours=hour, seconds=rng.randrange(7200)),
            provided_gas_fee=int(bid * rng.lognormvariate(0, 0.5)),
        )
    ]


def test_operators_are_linked_only_by_shared_sandwiches_or_rare_behavior(
    spark, source_of
):
    rng = random.Random(5)
    typical_wallets = [f"stock{n}" for n in range(10)]
    trades = [
        *make_sandwich_legs(
            rng,
            [*zip(typical_wallets, typical_wallets), ("opener", "closer")],
            bid=10**5,
            hour=0,
        ),
        *make_sandwich_legs(
            rng, [(f"night{n}", f"night{n}") for n in range(3)], bid=10**5, hour=-11
        ),
        *make_sandwich_legs(
            rng, [(f"rich{n}", f"rich{n}") for n in range(2)], bid=10**7, hour=0
        ),
        *block("stock0:B victim:B stock1:S", slot=-1),
        *block("stray:B victim:B stray:S", slot=-2),
    ]
    grouped = queries.learn_attacker_operators(spark, source_of(**with_swaps(trades)))
    assert values(grouped.where("operator_wallets = 1"), "attacker") == [
        *typical_wallets,
        "stray",
    ]
    assert values(grouped.where("operator_wallets > 1"), "operator_id", "attacker") == [
        *[("closer", wallet) for wallet in ("closer", "opener")],
        *[("night0", f"night{n}") for n in range(3)],
        *[("rich0", f"rich{n}") for n in range(2)],
    ]


@pytest.mark.parametrize(("pairs", "crowd"), [(3000, 3000), (1, 0)])
def test_clustering_recovers_synthetic_operators_without_false_merges(
    spark, pairs, crowd
):
    rng = np.random.default_rng(6)
    noise_variance = 0.09
    num_features = 14
    operators = np.append(np.repeat(np.arange(pairs), 2), np.full(crowd, pairs))
    centroids = rng.normal(0, 3, (pairs + 1, num_features))
    observations = centroids[operators] + rng.normal(
        0, noise_variance**0.5, (len(operators), num_features)
    )
    rows = [
        (wallet, profile, noise_variance)
        for wallet, profile in enumerate(observations.tolist())
    ]
    profiles = make_dataframe(
        spark, "member int, profile array<double>, noise double", rows
    )

    wallets, clusters = np.array(
        values(cluster_similar_profiles(profiles, num_features), "member", "group")
    ).T
    assert (operators[wallets] == operators[clusters]).all()
    size_counts = Counter(Counter(clusters).values())
    assert size_counts[2] >= 0.9 * pairs and max(size_counts) >= 0.99 * crowd


@pytest.mark.parametrize(
    ("query", "is_valid"),
    [
        (queries.learn_victim_risk, "risk BETWEEN 0 AND 1"),
        (queries.learn_launch_survival, "score BETWEEN 0 AND 1"),
        (queries.learn_wallet_segments, "segment BETWEEN 0 AND 4"),
        (queries.learn_attacker_operators, "operator_wallets >= 1"),
    ],
)
def test_models_handle_edge_cases_and_empty_input(
    spark, awkward, empty, query, is_valid
):
    edge_case_result, empty_result = run_concurrently(
        spark,
        lambda: query(spark, awkward).selectExpr(is_valid).distinct().collect(),
        lambda: query(spark, empty).collect(),
    )
    assert (edge_case_result, empty_result) == ([(True,)], [])
