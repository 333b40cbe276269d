"""Test the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from swapflow.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_dataframe

BENCHMARK_ITEM = random_text(random.Random(19), 30)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    """Create a source directory with a single-item benchmark and an empty documents table."""
    source_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_dataframe(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
    )
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{source_dir}/documents.parquet")
    return str(source_dir)


def test_stages_produce_expected_output_and_retain_clean_documents(spark, source):
    rng = random.Random(20)
    alphabets = {"aa": "aeiklmnostu", "bb": "bcdfgoprvyz"}
    clean_docs = [
        Doc(doc_id, random_text(rng, 200, alphabets[lang]), lang, f"source{doc_id % 3}")
        for doc_id, lang in enumerate(["aa", "bb"] * 15)
    ]
    bad_docs = [
        Doc(100, "12345 ..."),
        Doc(101, "это совсем другой язык", None),
        clean_docs[0]._replace(doc_id=102),
        Doc(103, " ".join(apply_random_edits(rng, split_words(clean_docs[2].text), 3))),
        Doc(104, f"{random_text(rng, 200)} {BENCHMARK_ITEM}", None),
    ]
    stage_dfs = [documents(spark, clean_docs + bad_docs)]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], source)))
    _, language_filtered_df, deduped_df, decontaminated_df, mixed_df, sharded_df = (
        stage_dfs
    )

    assert all(df.columns == COLUMNS for df in stage_dfs[1:-1])
    assert values(language_filtered_df, "doc_id") == [*range(30), 102, 103, 104]
    assert values(deduped_df, "doc_id") == [*range(30), 104]
    assert_same_rows(decontaminated_df.select(*Doc._fields), clean_docs)
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"source0": 4000, "source1": 1667, "source2": 3333}
    assert_same_rows(sharded_df.drop("shard"), mixed_df)


@pytest.mark.parametrize("stage", dict(STAGES))
def test_stage_handles_edge_case_rows(spark, source, stage):
    result_df = dict(STAGES)[stage](spark, documents(spark, EDGE_CASE_DOCS), source)
    assert result_df.columns[: len(COLUMNS)] == COLUMNS
    assert (
        {-9008}
        <= set(values(result_df, "doc_id"))
        <= {doc.doc_id for doc in EDGE_CASE_DOCS}
    )


def test_empty_input_returns_no_rows(spark, source):
    assert run(spark, source).collect() == []
