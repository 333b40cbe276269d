"""Test text statistics against a Python reference, and learned rules on held-out documents."""

import random
from collections import Counter

import numpy as np

from swapflow.llm.decision_list import DecisionList, learn_decision_list
from swapflow.llm.documents import read_table
from swapflow.llm.quality import learn_quality_rules, with_quality_verdict
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, random_text, split_words
from tests.support.compare import assert_same_rows, executed_plan, values
from tests.support.rows import make_dataframe

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def test_statistics_and_base_filter_match_reference(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *[random_text(rng, rng.randrange(120), "a#|") for _ in range(30)],
        *map(
            " ".join,
            (
                unique_words[1:],
                unique_words,
                unique_words + ["x"] * 50,
                unique_words + ["x"] * 51,
            ),
        ),
        "same\nsame\r\nsame\n \n \nsame",
    ]
    docs = [*EDGE_CASE_DOCS, *map(Doc, range(len(texts)), texts)]
    result_df = with_quality_verdict(documents(spark, docs), DecisionList(()))
    expected = [
        (doc.doc_id, *(counts := expected_counts(doc.text)), not counts[-1])
        for doc in docs
    ]
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS, "kept"), expected)


def test_sequential_covering_recovers_two_rules_despite_label_noise(spark):
    rng = np.random.default_rng(2)
    points = rng.random((4000, 3))
    true_labels = (points[:, 0] > 0.9) | ((points[:, 0] <= 0.4) & (points[:, 1] > 0.7))
    noisy_labels = true_labels[:3000] ^ (rng.random(3000) < 0.03)
    rules = learn_decision_list(dict(zip("xyz", points[:3000].T)), noisy_labels)
    assert 2 <= len(rules.rules) <= 8

    held_out_rows = [
        (*point, label) for point, label in zip(points.tolist(), true_labels.tolist())
    ][3000:]
    held_out_df = make_dataframe(
        spark, "x double, y double, z double, truth boolean", held_out_rows
    )
    assert (
        held_out_df.where(rules.first_match().isNotNull() != held_out_df.truth).count()
        <= 20
    )


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(3)
    features = dict(zip("xyz", rng.random((3, 2000))))
    assert learn_decision_list(features, rng.random(2000) < 0.05).rules == ()


def test_learned_rules_generalise_to_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    result_df = with_quality_verdict(
        docs_df, learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = result_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    outcomes = Counter(values(held_out_df, "base_failed", "quality", "kept"))
    assert outcomes[False, 1, False] <= 0.01 * outcomes[False, 1, True]
    assert outcomes[False, 0, True] <= 0.1 * outcomes[False, 0, False]

    plan = executed_plan(result_df.select("kept").limit(1))
    assert "Exchange" not in plan and "Python" not in plan


def test_edge_case_labels_and_empty_tables_produce_no_rules(spark):
    edge_case_labels = [
        (None, 0),
        (9004, None),
        (9005, 0),
        (9005, 0),
        (1, 0),
        (-9008, 1),
    ]
    labels_df = make_dataframe(spark, LABELS_SCHEMA, edge_case_labels)
    assert learn_quality_rules(documents(spark, EDGE_CASE_DOCS), labels_df).rules == ()
    rules = learn_quality_rules(
        documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert with_quality_verdict(documents(spark, []), rules).collect() == []
