"""Test the queries on the sample corpus."""

import hashlib
import zlib

import pytest

from swapflow.llm import queries
from swapflow.llm.documents import read_table
from tests.llm.corpus import Doc
from tests.llm.test_credentials import base_spans
from tests.llm.test_decontamination import expected_contamination
from tests.llm.test_near_duplicates import make_shingles
from tests.support.compare import assert_same_rows, values


@pytest.fixture(scope="module")
def docs(spark, sample) -> list[Doc]:
    return [
        Doc(*row)
        for row in values(read_table(spark, sample, "documents"), *Doc._fields)
    ]


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def assign_fold(doc: Doc, n_folds: int) -> int:
    return zlib.crc32(str(doc.doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name", ["quality_rules", "source_mix", "line_dedup", "hash_shards", "token_ids"]
)
def test_query_returns_one_row_per_document(spark, sample, docs, name):
    assert values(getattr(queries, name)(spark, sample), "doc_id") == [
        doc.doc_id for doc in docs
    ]


def test_secret_scan_returns_digest_of_base_spans(spark, sample, docs):
    expected = [
        (doc.doc_id, sha256(":".join(map(str, span)) for span in base_spans(doc.text)))
        for doc in docs
    ]
    assert_same_rows(
        queries.secret_scan(spark, sample).select("doc_id", "base_sha256"), expected
    )


def test_contamination_returns_digest_of_matched_items(spark, sample, docs):
    items = values(read_table(spark, sample, "benchmark"), "item_id", "text")
    expected = [
        (*counts, len(matched_items), sha256(matched_items), contaminated)
        for *counts, matched_items, contaminated in expected_contamination(docs, items)
    ]
    assert_same_rows(
        queries.contamination(spark, sample).drop("n_near_items"), expected
    )


def test_near_duplicates_share_a_cluster_and_dissimilar_texts_are_singletons(
    spark, sample, docs
):
    assignments = values(
        queries.near_duplicates(spark, sample), "doc_id", "class_id", "class_size"
    )
    shingle_sets = [set(make_shingles(doc.text)) for doc in docs]
    for (doc_id, cluster_id, cluster_size), shingles in zip(assignments, shingle_sets):
        similarities = {
            other: overlap / (len(shingles) + len(other_shingles) - overlap)
            for other, other_shingles in zip(assignments, shingle_sets)
            if other[0] != doc_id and 0.6 < len(shingles) / len(other_shingles) < 1.6
            if (overlap := len(shingles & other_shingles))
        }
        assert all(
            other[1] == cluster_id
            for other, jaccard in similarities.items()
            if jaccard >= 0.8
        )
        assert cluster_size == 1 or max(similarities.values()) >= 0.5


def test_language_id_is_accurate_on_held_out_documents(spark, sample, docs):
    predictions = values(
        queries.language_id(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    assert [held_out for _, held_out, _ in predictions] == [
        assign_fold(doc, 5) == 0 for doc in docs
    ]
    correct = [
        lang == doc.lang
        for (_, held_out, lang), doc in zip(predictions, docs)
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_ngram_model_outperforms_unigrams_on_held_out_documents(spark, sample, docs):
    scored_rows = (
        queries.ngram_scores(spark, sample)
        .where("held_out")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in scored_rows] == [
        doc.doc_id for doc in docs if assign_fold(doc, 7) == 2
    ]
    assert sum(row.score for row in scored_rows) > sum(
        row.base_score for row in scored_rows
    )
