"""Test per-source word targets against a Python reference and check that mixes meet them."""

import random
from collections import Counter
from itertools import cycle

import pytest

from swapflow.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, random_text, split_words
from tests.support.compare import assert_same_rows, values

RECIPE = MixConfig((3, 1, 2), scale=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(5)
    sources = ["hot"] * 8 + ["Z", "a10", "a9", "é", "\U0001f600", None]
    random_docs = [
        Doc(doc_id, random_text(rng, rng.randrange(900))) for doc_id in range(150)
    ]
    return [
        *EDGE_CASE_DOCS,
        Doc(500, "", source="empty"),
        *[doc._replace(source=rng.choice(sources)) for doc in random_docs],
    ]


def expected_targets(docs: list[Doc]) -> dict:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(RECIPE.weights))
    )
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sizes.total() - sum(capped.values()),
            weights.keys() - capped,
        )
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.mark.usefixtures("any_limits")
def test_plan_and_mix_meet_per_source_word_targets(spark, docs):
    plan = plan_mix(documents(spark, docs), RECIPE).collect()
    assert len(plan) == len(docs) and all(
        0 <= row.taken <= 2 * row.size for row in plan
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_targets(docs)
    )
    for source, target in expected_targets(docs).items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    mixed_df = mix_sources(documents(spark, docs), RECIPE)
    assert mixed_df.columns == documents(spark, docs).columns
    remaining_words = Counter()
    for row in plan:
        remaining_words[row.doc_id] += row.taken
    for doc_id, text in values(mixed_df, "doc_id", "text"):
        assert any(doc.doc_id == doc_id and doc.text.startswith(text) for doc in docs)
        remaining_words[doc_id] -= len(split_words(text))
    assert not any(remaining_words.values())


def test_sampling_depends_on_seed_not_row_order(spark, docs):
    baseline = plan_mix(documents(spark, docs), RECIPE).collect()
    assert_same_rows(
        plan_mix(documents(spark, reversed(docs)).repartition(7), RECIPE), baseline
    )
    reseeded_df = plan_mix(documents(spark, docs), MixConfig((3, 1, 2), 1.5, 2, seed=1))
    assert set(reseeded_df.collect()) != set(baseline)


def test_named_weights_truncate_duplicate_rows_at_target(spark):
    docs = [
        *[Doc(1, " a  b\nc d ", source="kept")] * 5,
        Doc(2, "e f", source="unnamed"),
    ]
    mixed_df = mix_sources(
        documents(spark, docs), MixConfig({"kept": 1, "absent": 5}, scale=0.5)
    )
    assert values(mixed_df, "text") == [" a  b\nc", " a  b\nc d ", " a  b\nc d "]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), RECIPE).collect() == []
