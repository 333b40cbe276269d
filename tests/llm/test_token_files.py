"""Test that token files round-trip exactly and match encoding each text individually."""

import os
import random
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swapflow.llm.token_files import (
    EncodingConfig,
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from swapflow.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, random_text
from tests.support.compare import assert_same_rows

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1f",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "a",
    "7",
    "<|endoftext|>",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def by_word() -> Encoder:
    return Encoder(
        Tokenizer.from_file(tokenizer_file("word_bpe_49k")).to_str(), word_by_word=True
    )


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(18)
    random_docs = [
        Doc(doc_id, random_text(rng, rng.randrange(90)))
        for doc_id in rng.sample(range(500), 200)
    ]
    return [*random_docs, *EDGE_CASE_DOCS, Doc(600, '"$"¤ <|endoftext|>')]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_word_by_word_encoding_matches_full_text_encoding(by_word, texts):
    expected = [
        by_word.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids, lengths = by_word.encode(pa.array(texts))
    assert [
        chunk.tolist() for chunk in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k", 1), ("byte_bpe_50k", 70_000)]
)
def test_documents_round_trip_in_doc_id_order(spark, docs, tmp_path, name, end_id):
    config = EncodingConfig(
        tokenizer_file(name), end_id, 16, word_by_word=name == "word_bpe_49k"
    )
    write_token_files(documents(spark, docs), str(tmp_path / "the ids"), config)
    stored_rows = (
        read_documents(spark, str(tmp_path / "the ids")).orderBy("start").collect()
    )

    encode = Tokenizer.from_file(config.tokenizer_file).encode
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [
            (d.doc_id, [*encode(d.text or "", add_special_tokens=False).ids, end_id])
            for d in docs
        ],
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_sequence_reads_are_zero_copy_and_files_not_in_manifest_are_ignored(
    spark, docs, tmp_path
):
    config = EncodingConfig(tokenizer_file("word_bpe_49k"), end_id=1, sequence_length=4)
    write_token_files(documents(spark, docs[:200]), str(tmp_path), config)
    entry = read_manifest(spark, str(tmp_path)).orderBy("part").collect()[-1]
    shutil.copy(tmp_path / entry.file, tmp_path / "part-of-a-lost-task.arrow")
    stored_rows = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    token_stream = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4")[
        entry.first_token :
    ]

    token_file = TokenFile(str(tmp_path / entry.file))
    baseline_bytes = pa.total_allocated_bytes()
    assert len(token_file) == entry.n_sequences > 256
    sequences = {i: token_file[i] for i in reversed(range(len(token_file)))}
    assert pa.total_allocated_bytes() <= baseline_bytes
    for i, (token_ids, mask) in sequences.items():
        assert (
            token_ids[mask.to_pylist()].tolist()
            == token_stream[4 * i : 4 * i + 4].tolist()
        )


def test_empty_input_round_trips(spark, tmp_path):
    config = EncodingConfig(tokenizer_file("word_bpe_49k"), end_id=1)
    write_token_files(documents(spark, []), str(tmp_path), config)
    assert read_documents(spark, str(tmp_path)).collect() == []
