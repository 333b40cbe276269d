"""Test similarity-join line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from unittest.mock import patch

import pytest

from swapflow.llm import lines as line_dedup
from swapflow.llm.lines import drop_similar_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, values


def deduplicate_lines(docs: list[Doc], threshold: Fraction) -> list[tuple]:
    seen_word_sets, results = [], {}
    for doc in sorted(set(docs), key=lambda doc: (doc.doc_id is not None, doc.doc_id)):
        retained_lines, removed_indices = [], []
        for line_idx, line in enumerate((doc.text or "").split("\n")):
            words = set(split_words(line))
            if words and any(
                Fraction(len(words & other), len(words | other)) >= threshold
                for other in seen_word_sets
                if not words.isdisjoint(other)
            ):
                removed_indices.append(line_idx)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        results[doc] = (
            doc.doc_id,
            doc.text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[doc] for doc in docs]


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(15)
    originals = [random_words(rng, count) for count in (6, 9, 10, 20, 40, 400, 3000)]
    lines = [
        *[
            apply_random_edits(rng, line, rng.randint(0, 1 + len(line) // 5))
            for line in originals * 25
        ],
        *[rng.choices("abcdefghijkl", k=rng.randrange(12)) for _ in range(300)],
    ]
    texts = [rng.choice([" ", "\t", " \r"]).join(words) for words in lines]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_DOCS,
        *[Doc(start, "\n".join(texts[start::60])) for start in range(60)],
    ]


@pytest.mark.usefixtures("any_limits")
def test_line_deduplication_matches_reference(spark, docs):
    deduped_df = drop_similar_lines(documents(spark, docs))
    expected = deduplicate_lines(docs, Fraction(4, 5))
    assert_same_rows(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_custom_threshold_matches_reference(spark, docs):
    deduped_df = drop_similar_lines(documents(spark, docs[-30:]), 0.55)
    expected = deduplicate_lines(docs[-30:], Fraction(55, 100))
    assert_same_rows(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_hash_collisions_do_not_affect_results(spark, docs, monkeypatch):
    monkeypatch.setattr("swapflow.llm.lines._HASH_BITS", 8)
    deduped_df = drop_similar_lines(documents(spark, docs[-30:]))
    expected = deduplicate_lines(docs[-30:], Fraction(4, 5))
    assert_same_rows(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs = [Doc(2, "b c d e\na b c x\n\nA B C D"), Doc(1, "a b c d\n\nd c b a e e")]
    deduped_df = drop_similar_lines(documents(spark, docs))
    assert values(deduped_df, "doc_id", "text") == [
        (1, "a b c d\n"),
        (2, "a b c x\n\nA B C D"),
    ]


def test_counts_words_from_cached_hashes_then_unpersists(spark):
    docs_df = documents(spark, [Doc(1, "a b c d e\nx y"), Doc(2, "a b c d\nx y\nz")])
    with patch.object(
        line_dedup, "_rarity_levels", wraps=line_dedup._rarity_levels
    ) as rarity_spy:
        deduped_df = drop_similar_lines(docs_df)
    (hashes_df,) = rarity_spy.call_args.args
    assert "string" not in dict(hashes_df.dtypes).values()
    assert not hashes_df.storageLevel.useDisk
    assert values(deduped_df, "text") == ["a b c d e\nx y", "z"]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert drop_similar_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        drop_similar_lines(documents(spark, []), 0)
