"""Tests that every exact query matches its reference SQL definition."""

from functools import partial

import pytest

from swapflow.catalog import discover_queries
from swapflow.definitions import list_definitions, load_definition
from swapflow.session import run_concurrently
from tests.support.compare import assert_matches_sql
from tests.support.shards import expecting_small_shards

# These definitions omit `transaction_id`, whose format is implementation-defined.
ENRICHMENT_DEFINITIONS = {
    "enrich_backfill": "enriched_rows",
    "enrich_slice_run": "slice_run_rows",
    "enrich_scheduled_runs": "scheduled_run_rows",
}
DEFINITIONS = {
    name: name for name in discover_queries() if name in list_definitions()
} | ENRICHMENT_DEFINITIONS

# Queries that switch plans for hot keys, skewed timestamps or large lookup tables.
ADAPTIVE_QUERIES = [
    "enrich_backfill",
    "join_match_audit",
    "launch_cohort_survival",
    "launch_snipers",
    "mev_by_token_age",
    "pool_balance_breaks",
    "pool_liquidity_daily",
    "price_gap_impact",
    "sandwich_wide",
    "token_route_prices",
    "trade_markouts",
    "wallet_fifo_profit",
    "wallet_rings",
    "wallet_sessions",
    "wash_round_trips",
]


def assert_as_defined(spark, name: str, source: str) -> None:
    result = discover_queries()[name](spark, source).drop("transaction_id")
    assert_matches_sql(result, load_definition(DEFINITIONS[name]), source)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_sample_edge_case_and_empty_data(
    spark, name, sample, awkward, empty
):
    checks = [
        partial(assert_as_defined, spark, name, data)
        for data in (sample, awkward, empty)
    ]
    run_concurrently(spark, *checks)


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
def test_plan_for_large_skewed_data_matches_sql(spark, name, awkward):
    assert_as_defined(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "enriched_table_checks",
        "fee_by_mev_role",
        "mev_flags",
        "mev_flags_per_type",
        "sandwich_legs",
        "victim_rate_by_size",
    ],
)
def test_query_shards_fit_partition_size(spark, name, sample):
    with expecting_small_shards(spark):
        assert_as_defined(spark, name, sample)


def test_only_approximate_and_ml_queries_lack_sql_definition():
    undefined = set(discover_queries()) - set(DEFINITIONS) - {"token_rotation_rank"}
    assert all(name.startswith(("approx_", "learn_")) for name in undefined)
