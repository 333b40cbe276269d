"""Read and write a tokenised corpus as Arrow files of fixed-length sequences.

Token ids are concatenated in `doc_id` order, with an end-of-document id after each document, and
packed into sequences. Each file is an Arrow stream with an IPC file footer that indexes every
batch, so a trainer can memory-map it for zero-copy access to any sequence. Each row has:

- `input_ids`, a fixed-size list of 16-bit ids, or 32-bit ones if the vocabulary needs them;
- `mask`, a fixed-size list that is false only for the padding of a file's last sequence;
- `doc_ids` and `doc_ends`, the documents that end in this sequence and their exclusive end offsets.

The Parquet table `manifest` lists the files in order. Each task attempt writes its own file and
only the successful attempt is listed, so readers never see partial output from a lost executor.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from swapflow.llm.arrays import as_binary, iter_blocks
from swapflow.llm.documents import document_key, text, workspace
from swapflow.llm.tokenizing import Encoder
from swapflow.storage import files

TEXT_BYTES_PER_FILE = 256 * 2**20
SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = "part bigint, file string, n_sequences bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class EncodingConfig:
    """Encoding settings: the `tokenizers` JSON file and the token sequence layout.

    Set `word_by_word` for a tokenizer that splits on whitespace and discards it; see `Encoder`.
    """

    tokenizer_file: str
    end_id: int
    sequence_length: int = 2048
    word_by_word: bool = False


def write_token_files(docs: DataFrame, path: str, encoding: EncodingConfig) -> None:
    """Encode `docs` into the new directory `path`, which must be accessible to all executors.

    A null or empty text produces only the end id. Duplicate rows are preserved. Rows are sorted by
    `doc_id`, nulls first, with the text hash as a tiebreaker. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    definition = Path(encoding.tokenizer_file).read_text(encoding="utf-8")
    (total_bytes,) = docs.agg(zeroifnull(F.sum(octet_length(text())))).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TEXT_BYTES_PER_FILE),
    )
    sort_keys = ["doc_id", "text_hash"]
    sorted_docs = (
        docs.select(document_key(), text().alias("text"))
        .select("doc.*", "text")
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_part, _resolve_uri(spark, path), definition, encoding
    )
    with workspace(spark):
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{path}/manifest"
        )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `file`, with its global `first_sequence` and `first_token` offsets."""
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"first_{unit}": zeroifnull(F.sum(f"n_{unit}s").over(preceding_parts))
        for unit in ("sequence", "token")
    }
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumns(offsets)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` holds its token ids,
    including the end id, as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, path)
    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return partitioned_by_file.mapInArrow(
        partial(_read_parts, _resolve_uri(spark, path)), _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        self.reader = pa.ipc.open_file(source)
        self.batch_rows = len(self.reader.get_batch(0))

    def __len__(self) -> int:
        last_batch_index = self.reader.num_record_batches - 1
        return last_batch_index * self.batch_rows + len(
            self.reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as zero-copy views of the file."""
        batch_index, row = divmod(range(len(self))[index], self.batch_rows)
        batch = self.reader.get_batch(batch_index)
        return batch["input_ids"][row].values.to_numpy(), batch["mask"][row].values

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of documents in order, as (`doc_id`s, flattened token ids, lengths)."""
        remainder = np.empty(0, "<u4")
        for batch in map(self.reader.get_batch, range(self.reader.num_record_batches)):
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                rows * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            lengths = np.diff(ends + len(remainder), prepend=0)
            ids = np.concatenate([remainder, batch["input_ids"].flatten().to_numpy()])
            complete_ids, remainder = np.split(ids, [lengths.sum()])
            yield batch["doc_ids"].flatten(), complete_ids, lengths


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` as Spark does and return a URI that Arrow's file systems accept."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a:", "s3:", 1)
    )


def _write_part(
    folder: str,
    definition: str,
    encoding: EncodingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequences = _pack_sequences(
        batches, Encoder(definition, encoding.word_by_word), encoding
    )
    if (first_batch := next(sequences, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06}-{uuid4().hex}.arrow"
    n_sequences = 0
    n_tokens = 0
    file_system, root = fs.FileSystem.from_uri(folder)
    with (
        file_system.open_output_stream(f"{root}/{file_name}") as sink,
        pa.ipc.new_file(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["mask"].flatten().true_count
    entry = {
        "part": partition_id,
        "file": file_name,
        "n_sequences": n_sequences,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, encoding: EncodingConfig
) -> Iterator[pa.RecordBatch]:
    """Encode and pack texts into batches of `SEQUENCES_PER_BATCH`; only the last may be smaller."""
    max_token_id = max(encoding.end_id, *encoder.tokenizer.get_vocab().values())
    ids = np.empty(0, np.uint16 if max_token_id < 2**16 else np.uint32)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    seq_len = encoding.sequence_length
    batch_tokens = SEQUENCES_PER_BATCH * seq_len
    for block in iter_blocks(batches):
        encoded, lengths = encoder.encode(block["text"])
        ends = np.append(ends, len(ids) + np.cumsum(lengths + 1))
        terminated_ids = np.insert(
            encoded.astype(ids.dtype), np.cumsum(lengths), encoding.end_id
        )
        ids = np.append(ids, terminated_ids)
        doc_ids = pa.concat_arrays([doc_ids, block["doc_id"]])
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                ids[:batch_tokens], doc_ids[:n_docs], ends[:n_docs], seq_len
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, seq_len)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, seq_len), side="right"
    )
    relative_ends = ((ends - 1) % seq_len + 1).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(offsets, relative_ends),
        }
    )


def _read_parts(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        token_offset = entry["first_token"]
        for doc_ids, ids, lengths in TokenFile(f"{folder}/{entry['file']}").documents():
            starts = token_offset + np.cumsum(lengths) - lengths
            columns = [doc_ids, starts, lengths, as_binary(ids, lengths)]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            token_offset += len(ids)
