"""Test shard assignment against a Python reference that splits hash buckets recursively."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from swapflow.llm.documents import document_key
from swapflow.llm.sharding import with_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, random_text
from tests.support.compare import assert_same_rows, values

LIMIT = 3000


def split(rows: list[tuple], prefix: str = "") -> list[tuple]:
    """Return a `(doc_id, shard)` assignment for each `(doc_id, hash_bits, size)` row."""
    if sum(size for _, _, size in rows) <= LIMIT:
        return [(doc_id, f"h{prefix}") for doc_id, _, _ in rows]
    if len({hash_bits for _, hash_bits, _ in rows}) == 1:
        rows_per_shard = max(1, LIMIT // rows[0][2])
        return [
            (row[0], f"h{prefix}-{i // rows_per_shard}") for i, row in enumerate(rows)
        ]
    children = (
        (prefix + bit, [row for row in rows if row[1][len(prefix)] == bit])
        for bit in "01"
    )
    return [
        assignment
        for child_prefix, child_rows in children
        for assignment in split(child_rows, child_prefix)
    ]


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(17)
    return [
        Doc(doc_id, random_text(rng, rng.choice([5, 50, 500]))) for doc_id in range(120)
    ]


@pytest.mark.usefixtures("any_limits")
def test_only_oversized_buckets_split_and_duplicate_rows_overflow(spark, docs):
    docs_df = documents(spark, [*docs, *EDGE_CASE_DOCS, *[Doc(7, "é" * 200)] * 60])
    hashed_rows = docs_df.select("doc_id", "text", xxhash64(document_key())).collect()
    reference_input = [
        (doc_id, f"{key_hash % 2**64:064b}", len((text or "").encode()) + 8)
        for doc_id, text, key_hash in hashed_rows
    ]
    assert_same_rows(
        with_shards(docs_df, LIMIT).select("doc_id", "shard"), split(reference_input)
    )


def test_adding_documents_only_splits_existing_shards(spark, docs):
    before, after = (
        dict(
            values(with_shards(documents(spark, corpus), 10 * LIMIT), "doc_id", "shard")
        )
        for corpus in (docs[:60], docs)
    )
    assert len(set(after.values())) > len(set(before.values())) > 1
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_writes_one_file_per_shard_within_size_limit_and_preserves_rows(
    spark, docs, tmp_path
):
    docs_df = documents(spark, [*docs, *EDGE_CASE_DOCS[:-2]])
    sharded_df = write_shards(docs_df, str(tmp_path / "shards"), 10 * LIMIT)
    assert_same_rows(sharded_df.drop("shard"), docs_df.drop("shard"))
    shard_sizes = Counter()
    for shard, text in values(sharded_df, "shard", "text"):
        shard_sizes[shard] += len((text or "").encode())
    assert max(shard_sizes.values()) <= 10 * LIMIT
    assert len(list(Path(tmp_path, "shards").glob("*/*.parquet"))) == len(shard_sizes)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), LIMIT).collect()
        == []
    )
