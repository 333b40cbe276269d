"""Tests comparing the generic operators with Python reference implementations on random, skewed data."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, explode, floor, lit, sequence

from swapflow.operators.copies import deduplicate_by_sort
from swapflow.operators.graph import connected_components, page_rank
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import CHUNK, MAX, SUM, KeyedOrdering
from swapflow.operators.pairs import bucket_pairs
from swapflow.operators.ranking import build_distribution, percentile
from swapflow.operators.similarity import find_similar_pairs
from swapflow.operators.skew import find_hot_keys
from tests.support.compare import assert_same_rows, executed_plan, values
from tests.support.rows import make_dataframe

SKEWED_SCHEMA = "key string, place int, amount int"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return skewed rows: about half have the key `hot`, and some have a null amount."""
    rng = random.Random(1)
    amounts = [None, *range(-9, 9)]
    return [
        (rng.choice(["hot", f"key{rng.randrange(40)}"]), position, rng.choice(amounts))
        for position in rng.sample(range(1000), 300)
    ]


@pytest.mark.usefixtures("tiny_limits")
def test_find_hot_keys_detects_only_frequent_keys(spark, skewed):
    df = make_dataframe(spark, SKEWED_SCHEMA, skewed)
    assert set(values(find_hot_keys(df, ["key"]).rows_of(df), "key")) == {"hot"}
    assert find_hot_keys(df, ["key", "place"]) is None
    hot_df = df.where("key = 'hot'")
    assert find_hot_keys(hot_df, ["key"]).other_rows(hot_df).isEmpty()


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("layout", ["whole keys", "fixed chunks", "hot keys in ranges"])
def test_window_results_are_independent_of_key_chunking(spark, skewed, layout):
    ordering = KeyedOrdering(["key"], ["place"])
    df = make_dataframe(spark, SKEWED_SCHEMA, skewed)

    def apply_windows(part_df):
        part_df = ordering.with_previous(part_df, "place").withColumn(
            "peak", col("amount")
        )
        return ordering.with_running(
            ordering.with_running(part_df, SUM, "amount"), MAX, "peak"
        )

    if layout == "hot keys in ranges":
        result = ordering.over_distinct(df.union(df), apply_windows)
    elif layout == "fixed chunks":
        result = apply_windows(df.withColumn(CHUNK, floor(col("place") / 20)))
    else:
        result = apply_windows(df)

    def aggregate(agg_func, rows):
        amounts = [amount for _, _, amount in rows if amount is not None]
        return agg_func(amounts) if amounts else None

    expected = []
    for key, position, _ in skewed:
        key_rows = sorted(row for row in skewed if row[0] == key)
        frame = [row for row in key_rows if row[1] <= position]
        previous = frame[-2][1] if len(frame) > 1 else None
        expected.append(
            (
                position,
                previous,
                aggregate(sum, frame),
                aggregate(max, frame),
                aggregate(sum, key_rows),
            )
        )
    columns = [
        "place",
        "previous.place",
        "amount_through",
        "peak_through",
        "amount_total",
    ]
    assert_same_rows(result.select(*columns), expected)


def test_percentiles_are_exact_without_interpolation(spark, skewed):
    percents = [1, 50, 90, 100]
    amounts_by_key = defaultdict(list)
    for key, _, amount in skewed:
        if amount is not None:
            amounts_by_key[key].append(amount)
    expected = [
        (
            key,
            *[
                sorted(amounts)[math.ceil(len(amounts) * percent / 100) - 1]
                for percent in percents
            ],
        )
        for key, amounts in amounts_by_key.items()
    ]
    distribution = build_distribution(
        make_dataframe(spark, SKEWED_SCHEMA, skewed).dropna(), ["key"], "amount"
    )
    agg_exprs = [percentile("amount", percent) for percent in percents]
    assert_same_rows(distribution.groupBy("key").agg(*agg_exprs), expected)


def test_small_dimension_is_broadcast(spark, skewed):
    names = Dimension(
        make_dataframe(spark, "key string, name string", [("hot", "Hot")]), "key"
    )
    joined = names.attach_to(make_dataframe(spark, SKEWED_SCHEMA, skewed))
    assert "Exchange hashpartitioning" not in executed_plan(joined)


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_dimension_is_salted_and_matches_unsalted_join(spark, skewed, how):
    facts = make_dataframe(spark, SKEWED_SCHEMA, [*skewed, (None, 0, 0)])
    names = make_dataframe(
        spark, "key string, name string", [("hot", "Hot"), ("key1", None), ("idle", "")]
    )
    salted = Dimension(names, "key").attach_to(facts, how)
    assert "_salt" in executed_plan(salted)
    assert_same_rows(salted, facts.join(names, "key", how))


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(vertex, vertex + 1) for vertex in range(200)]
    star = [(vertex, 1000) for vertex in range(1001, 1100)]
    edges = make_dataframe(
        spark, "a int, b int", [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)]
    )
    components = [range(201), range(1000, 1100), range(2000, 2002)]
    expected = [
        (vertex, members[0], len(members))
        for members in components
        for vertex in members
    ]
    assert_same_rows(connected_components(edges), expected)


@pytest.mark.usefixtures("tiny_limits")
def test_page_rank_converges_with_hubs_dangling_nodes_and_rank_sinks(spark):
    rng, num_vertices = random.Random(2), 30
    weights = {(0, target): 1 for target in range(1, num_vertices)} | {
        (28, 29): 5,
        (29, 28): 1,
    }
    for _ in range(40):
        weights[rng.randrange(20), rng.randrange(num_vertices)] = rng.randint(1, 9)

    adjacency = np.zeros((num_vertices, num_vertices))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / num_vertices
    )
    expected = np.linalg.matrix_power(transition_matrix, 1024)[0]

    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranked = page_rank(
        make_dataframe(spark, "source int, target int, weight bigint", edges)
    )
    scores = [score for _, score in values(ranked, "vertex", "score")]
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


@pytest.mark.usefixtures("tiny_limits")
def test_tiling_emits_each_bucket_pair_once(spark):
    buckets = {"large": range(9), "pair": [0, 1], "single": [5]}
    entries = [
        (bucket, member) for bucket, members in buckets.items() for member in members
    ]
    pairs = bucket_pairs(
        make_dataframe(spark, "bucket string, member int", entries), ["bucket"]
    )
    expected = [
        pair for members in buckets.values() for pair in combinations(members, 2)
    ]
    assert_same_rows(pairs.select("a.member", "b.member"), expected)


@pytest.mark.parametrize("all_buckets_are_large", [False, True])
def test_similar_pairs_have_high_recall_and_no_false_positives(
    spark, request, all_buckets_are_large
):
    if all_buckets_are_large:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(3)
    base_sets = [rng.sample(range(1, 500), size) for size in (5, 6, 8, 12, 40, 100)]
    sets = [
        {0, *[item for item in base_set if rng.random() < 0.75]}
        for base_set in base_sets * 12
    ]
    jaccard_pairs = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 5
    }
    expected = {pair for pair in jaccard_pairs if pair[-1] >= 0.5}

    items = [
        (member, item) for member, item_set in enumerate(sets) for item in item_set
    ]
    actual = find_similar_pairs(
        make_dataframe(spark, "member int, item int", items * 2), 0.5, 5
    ).collect()
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


def test_members_sharing_only_frequent_items_are_not_paired(spark):
    frequent_items = lit([-1, -2, -3, -4])
    unique_items = sequence(4 * col("id"), 4 * col("id") + 3)
    member_items = spark.range(30_000).select(
        "id", explode(concat(frequent_items, unique_items))
    )
    near_duplicate = make_dataframe(
        spark, "member int, item int", [(-1, item) for item in range(-4, 3)]
    )
    result = find_similar_pairs(
        near_duplicate.union(member_items), threshold=0.5, min_size=5
    )
    assert result.collect() == [(-1, 0, 7, 7 / 8)]


def test_deduplicate_by_sort_compares_all_columns_and_treats_nulls_as_equal(spark):
    distinct_rows = [
        (key, a, b) for key in (None, 1) for a in (None, "", "x") for b in (None, 0.5)
    ]
    df = spark.createDataFrame(distinct_rows * 3, "key int, a string, b double")
    assert_same_rows(deduplicate_by_sort(df, "key"), distinct_rows)
