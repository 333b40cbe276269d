"""Test phrase search and contamination detection against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from swapflow.llm.decontamination import with_contamination
from swapflow.llm.phrase_index import PhraseIndex, terms
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    ascii_lower,
    documents,
    random_text,
    random_words,
)
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "items", "contaminated"]


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_contamination(docs: list[Doc], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in (
            range(max(1, len(words) - 12)) if (words := tokenize(text)) else ()
        ):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    for doc in docs:
        words = tokenize(doc.text)
        hit_positions = set()
        matched_items = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_items.update(map(str, item_ids - {None}))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc.doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_items),
                contaminated,
            )
        )
    return results


@pytest.mark.usefixtures("any_limits")
def test_contamination_matches_sliding_window_reference(spark):
    rng = random.Random(16)
    passages = [random_words(rng, count) for count in (2, 3, 12, 13, 14, 40, 40, 60)]
    items = [
        *enumerate(map(" ".join, passages), 7),
        *[(20, "Again, again; AGAIN! " * 5)] * 2,
        *[
            (21, None),
            (22, "?!"),
            (23, "ONE"),
            (24, "été"),
            (25, "istanbul"),
            (None, "no id"),
        ],
        (26, " ".join(passages[-1][10:30])),
    ]
    docs = [*EDGE_CASE_DOCS, Doc(200, "one" + " x" * 19), Doc(201, "one" + " x" * 20)]
    for doc_id, passage in enumerate(passages * 6):
        excerpt = rng.choice([" ", "-", ",\n"]).join(
            passage[rng.choice([0, 0, 1, 20]) :]
        )
        padding = [random_text(rng, rng.choice([0, 30, 300])) for _ in range(2)]
        docs.append(
            Doc(doc_id, f" {rng.choice([excerpt, excerpt.upper()])} ".join(padding))
        )
    result_df = with_contamination(
        documents(spark, docs), make_dataframe(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), expected_contamination(docs, items)
    )


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "x rare red fox",
        "rare big red fox",
        "fox rare red",
        "rare x x x x red fox",
        "red",
    ]
    PhraseIndex.build(
        documents(spark, map(Doc, range(5), texts)), str(tmp_path / "index")
    )
    queries_df = make_dataframe(
        spark, "phrase string", [("rare red fox",), ("rare absent",), ("",)]
    )
    phrases_df = queries_df.withColumn("terms", terms(col("phrase")))
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slop=3
    )
    assert values(matches_df, "doc.doc_id", "start", "distance") == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 1, 3),
    ]


def test_passage_with_inserted_word_is_only_a_near_match(spark):
    benchmark_df = make_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, "what is six times seven")]
    )
    docs_df = documents(spark, [Doc(1, "what is, um, six times seven")])
    result_df = with_contamination(docs_df, benchmark_df)
    assert values(result_df, "n_hit", "items", "near_items") == [(0, [], ["1"])]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = with_contamination(
        documents(spark, EDGE_CASE_DOCS[:5]),
        make_dataframe(spark, BENCHMARK_SCHEMA, []),
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        expected_contamination(EDGE_CASE_DOCS[:5], []),
    )
