"""Test sketches, banded alignment and clustering against brute-force pairwise edit distance."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swapflow.llm.near_duplicates import (
    with_duplicate_clusters,
    without_near_duplicates,
)
from swapflow.llm.order_minhash import OrderMinHash, within_edit_distance
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, values

METHOD = OrderMinHash()
SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for item_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, item_b in enumerate(b):
            row.append(
                min(prev_row[j] + (item_a != item_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def make_shingles(text: str | None) -> list[tuple]:
    words = split_words((text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def expected_duplicate_classes(docs: list[Doc]) -> list[tuple]:
    sequences = [make_shingles(doc.text) for doc in docs]
    clusters = [{n} for n in range(len(docs))]
    for (i, a), (j, b) in combinations(enumerate(sequences), 2):
        max_edits = max(len(a), len(b)) // 5
        if (
            j not in clusters[i]
            and abs(len(a) - len(b)) <= max_edits
            and len({*a} - {*b}) <= max_edits
        ):
            if edit_distance(a, b) <= max_edits:
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    return [
        (doc.doc_id, min({docs[member].doc_id for member in cluster}), len(cluster))
        for doc, cluster in zip(docs, clusters)
    ]


@given(SEQUENCES, SEQUENCES, st.integers(0, 25))
@settings(max_examples=500, deadline=None, database=None)
def test_banded_edit_distance_matches_reference(a, b, max_edits):
    is_within = within_edit_distance(
        np.array(a, np.uint64), np.array(b, np.uint64), max_edits
    )
    assert is_within == (edit_distance(a, b) <= max_edits)


def test_signatures_are_sensitive_to_order_and_repetition():
    def sketch_similarity(a: list[str], b: list[str]) -> float:
        minhash = OrderMinHash(signatures=400)
        sketch_a, sketch_b = map(
            minhash.sketch, minhash.shingles(pa.array([" ".join(a), " ".join(b)]))
        )
        return (sketch_a == sketch_b).mean()

    rng = random.Random(6)
    words = random_words(rng, 1000)
    reordered = [
        word for start in range(900, -1, -100) for word in words[start : start + 100]
    ]
    assert sketch_similarity(words, apply_random_edits(rng, words, 5)) > 0.7
    assert sketch_similarity(words, reordered) < 0.05
    assert sketch_similarity(words[:100] * 2, words[:100] * 10) < 0.05


def test_long_texts_are_aligned_without_truncation():
    rng = random.Random(7)
    words = random_words(rng, 100_000)
    different_suffix = words[:75_000] + random_words(rng, 25_000)
    texts = map(
        " ".join, (words, apply_random_edits(rng, words, 300), different_suffix)
    )
    original, similar, dissimilar = METHOD.shingles(pa.array(texts))
    assert (METHOD.sketch(original) == METHOD.sketch(similar)).any()
    assert METHOD.are_near(original, similar) and not METHOD.are_near(
        original, dissimilar
    )


@pytest.mark.usefixtures("any_limits")
def test_clusters_match_pairwise_reference(spark):
    rng = random.Random(8)
    original, prefix, chain = (random_words(rng, count) for count in (100, 70, 140))
    shared_prefix_texts = [
        prefix + random_words(rng, rng.randint(12, 30)) for _ in range(25)
    ]
    texts = [
        *[apply_random_edits(rng, original, rng.randrange(7)) for _ in range(40)],
        *shared_prefix_texts,
        *[apply_random_edits(rng, words, 3) for words in shared_prefix_texts[:10]],
        *[chain[start : start + 80] for start in range(0, 60, 6)],
        *[random_words(rng, 50) for _ in range(10)],
        original[50:] + original[:50],
        [f"{word.upper()}\t" for word in original],
        ["one"],
    ]
    doc_ids = rng.sample(range(1000), len(texts))
    docs = [*EDGE_CASE_DOCS, *map(Doc, doc_ids, map(" ".join, texts))]
    clustered_rows = with_duplicate_clusters(documents(spark, docs)).collect()
    assert_same_rows(
        [(r.doc_id, r.class_id, r.class_size) for r in clustered_rows],
        expected_duplicate_classes(docs),
    )
    assert all(row.is_first == (row.doc_id == row.class_id) for row in clustered_rows)


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    deduped_df = without_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [
        None,
        -9008,
        9001,
        9004,
        9005,
        9006,
        9006,
        9007,
        2**40,
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_clusters(documents(spark, [])).collect() == []
