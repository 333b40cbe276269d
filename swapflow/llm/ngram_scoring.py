"""Document scoring with a corpus-wide interpolated n-gram language model.

The model is fully distributed and unpruned. Documents are packed into blocks, and each block's
distinct n-grams and local counts are shuffled by hash range. The task for each range returns the
corpus-wide counts. With this pre-aggregation, a frequent n-gram costs only one entry per block.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, when, xxhash64, zeroifnull

from swapflow.llm.arrays import (
    as_binary,
    iter_blocks,
    run_sums,
    mix64,
    split_words,
    hash_words,
)
from swapflow.llm.documents import document_key, text, workspace
from swapflow.llm.interpolation import (
    CorpusTotals,
    ngram_estimates,
    event_classes,
    fit_weights,
    lag_values,
)
from swapflow.session import temporary_settings
from swapflow.storage.scratch import materialize

TOKENS_PER_RANGE = 1_000_000

_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Batches must be large enough to fill blocks even after being split by role.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# The role of a block's documents. Tuning documents are also used for training.
_SCORED, _TRAINING, _TUNING = range(3)
# Sentinel values used in place of word hashes for the start and end of a document.
_START, _END = 1, 2

_BLOCK_SCHEMA = (
    "block bigint, role int, doc_ids array<bigint>, lengths array<bigint>, "
    "words binary, codes binary"
)
_REQUEST_SCHEMA = (
    "block bigint, role int, range bigint, size bigint, keys binary, counts binary"
)
_RESPONSE_SCHEMA = (
    "block bigint, role int, range bigint, size bigint, counts binary, known bigint"
)
_EVENTS_SCHEMA = "class bigint, bucket bigint, events bigint, sums array<double>"
_SCORES_SCHEMA = (
    "doc_id bigint, in_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "unigram_score double, score double"
)


def score_documents(
    docs: DataFrame, in_training: Column, order: int = 3, tune_every: int = 8
) -> DataFrame:
    """Score each row of `docs` with a model trained on the rows where `in_training` is true.

    Tokens are the ASCII-lowercased words plus one end-of-document token. `score` is the log10
    probability of the text under the model of the given `order`, and `unigram_score` is the same
    under a unigram model with add-one smoothing. `n_tokens` is the document's token count,
    `n_known` is how many of them occur in training, and `train_tokens` is the training token count.

    Interpolation weights are fitted on one in every `tune_every` training documents, using
    leave-one-out counts. N-grams are identified by a 64-bit hash.

    Null text has only the end token, a null `in_training` is treated as false, and duplicate rows
    are counted separately. If the training set is empty, every token has probability 1. Other
    columns are ignored, a null `doc_id` is passed through, and empty input produces empty output.
    """
    spark = docs.sparkSession
    is_tuning = xxhash64(document_key()) % tune_every == 0
    role = (
        when(in_training & is_tuning, _TUNING)
        .when(in_training, _TRAINING)
        .otherwise(_SCORED)
    )
    docs_with_role = docs.select(
        col("doc_id").cast("bigint"), role.alias("role"), text().alias("text")
    )
    with workspace(spark) as retain_output, temporary_settings(spark, _SETTINGS):
        blocks = materialize(docs_with_role.mapInArrow(_pack_blocks, _BLOCK_SCHEMA))
        num_train_docs, num_train_tokens, total_tokens = _corpus_sizes(blocks)
        parallelism = spark.sparkContext.defaultParallelism
        ranges = max(parallelism, math.ceil(total_tokens / TOKENS_PER_RANGE))

        replies = _lookup_ngram_counts(blocks, 1, ranges)
        vocab_size = (
            replies.select("range", "known").distinct().agg(zeroifnull(F.sum("known")))
        )
        totals = CorpusTotals(num_train_docs, num_train_tokens, *vocab_size.first())
        for ngram_order in range(2, order + 1):
            replies = replies.unionByName(
                _lookup_ngram_counts(blocks, ngram_order, ranges)
            )

        weights = _tune_weights(blocks, replies, order, totals)
        scores = _apply_per_block(
            blocks, replies, partial(_score_block, totals, weights), _SCORES_SCHEMA
        )
        return retain_output(materialize, scores)


def _corpus_sizes(blocks: DataFrame) -> tuple[int, int, int]:
    """Return the training document count, training token count and total token count."""
    num_tokens = aggregate(
        "lengths", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    is_training = col("role") != _SCORED
    count_exprs = [
        when(is_training, F.size("lengths")),
        when(is_training, num_tokens),
        num_tokens,
    ]
    return tuple(blocks.agg(*[zeroifnull(F.sum(expr)) for expr in count_exprs]).first())


def _lookup_ngram_counts(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """Return training counts for n-grams of the given `order`, per block and hash range."""
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order, ranges), _REQUEST_SCHEMA
    )
    replies = requests.groupBy("range").applyInArrow(
        _resolve_count_requests, _RESPONSE_SCHEMA
    )
    return materialize(replies).withColumn("order", lit(order))


def _apply_per_block(
    blocks: DataFrame, replies: DataFrame, func: Callable, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(_Block(block), block_replies), schema
    )


def _tune_weights(
    blocks: DataFrame, replies: DataFrame, order: int, totals: CorpusTotals
) -> np.ndarray:
    is_tuning = col("role") == _TUNING
    orders = range(order + 1)
    events = _apply_per_block(
        blocks.where(is_tuning),
        replies.where(is_tuning),
        partial(_held_out_events, totals),
        _EVENTS_SCHEMA,
    )
    means = [F.sum(col("sums")[n]) / F.sum("events") for n in orders]
    class_stats = (
        events.groupBy("class", "bucket").agg(F.sum("events"), *means).drop("class")
    )
    stats = np.array(sorted(map(tuple, class_stats.collect()))).reshape(
        -1, len(class_stats.columns)
    )
    return fit_weights(stats[:, 0].astype(np.int64), stats[:, 2:], stats[:, 1])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with vocabulary hashes and compressed, dictionary-encoded tokens."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for role in (_SCORED, _TRAINING, _TUNING):
            for block in iter_blocks([batch.filter(pc.equal(batch["role"], role))]):
                words = split_words(pc.ascii_lower(block["text"]))
                codes = np.insert(
                    words.codes, np.cumsum(words.lengths), len(words.vocabulary)
                )
                byte_planes = (
                    codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                )
                hashes = np.append(hash_words(words.vocabulary), np.uint64(_END))
                yield pa.record_batch(
                    {
                        "block": [next(block_ids)],
                        "role": block["role"][:1],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(block)], block["doc_id"]
                        ),
                        "lengths": [words.lengths + 1],
                        "words": [hashes.tobytes()],
                        "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
                    }
                )


class _Block:
    """A block of tokenized documents, decoded from one packed row."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.role = row["role"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        byte_planes = pa.decompress(
            row["codes"][0].as_buffer(), 4 * self.lengths.sum(), "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .ravel()
        )
        self.tokens = np.frombuffer(row["words"][0].as_py(), np.uint64)[codes]

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = mix64(lag_values(keys, self.lengths, _START)) + self.tokens
        return keys

    def counts(self, replies: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield every token's block-local n-gram ID and its training count."""
        for order in sorted(replies["order"].unique().to_pylist()):
            order_replies = replies.filter(pc.equal(replies["order"], order)).sort_by(
                "range"
            )
            _, ngram_ids = np.unique(self.keys(order), return_inverse=True)
            yield ngram_ids, _unpack_counts(order_replies)[ngram_ids]


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return as_binary(counts.astype(np.min_scalar_type(int(counts.max()))), sizes)


def _unpack_counts(table: pa.Table) -> np.ndarray:
    packed = zip(table["counts"].to_pylist(), table["size"].to_pylist())
    arrays = [
        np.frombuffer(buffer, f"u{len(buffer) // size}") for buffer, size in packed
    ]
    return np.concatenate(arrays).astype(np.int64)


def _build_count_requests(
    order: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = _Block(row)
        keys, counts = np.unique(block.keys(order), return_counts=True)
        range_ids, sizes = np.unique((keys >> 32) * ranges >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(sizes)),
                "role": pa.repeat(row["role"][0], len(sizes)),
                "range": range_ids.astype(np.int64),
                "size": sizes,
                "keys": as_binary(keys, sizes),
                "counts": _pack_counts(counts * (block.role != _SCORED), sizes),
            }
        )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    """Sum the n-gram counts in one hash range and return them to each block in request order."""
    keys = np.frombuffer(b"".join(requests["keys"].to_pylist()), np.uint64)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    global_counts = np.bincount(ngram_ids, _unpack_counts(requests))
    return (
        requests.select(["block", "role", "range", "size"])
        .append_column(
            "counts",
            _pack_counts(global_counts[ngram_ids], requests["size"].to_numpy()),
        )
        .append_column(
            "known", pa.repeat(int(np.count_nonzero(global_counts)), len(requests))
        )
    )


def _held_out_events(
    totals: CorpusTotals, block: _Block, replies: pa.Table
) -> pa.Table:
    doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    leave_one_out_counts = []
    for ngram_ids, counts in block.counts(replies):
        doc_ngram_keys = doc_indices * len(ngram_ids) + ngram_ids
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        leave_one_out_counts.append(counts - in_doc_counts[inverse])
    remaining_tokens = totals.tokens - block.lengths[doc_indices]
    leave_one_out_totals = CorpusTotals(
        totals.documents - 1, remaining_tokens, totals.vocabulary
    )
    buckets, estimates = ngram_estimates(
        leave_one_out_counts, block.lengths, leave_one_out_totals
    )

    classes, first_indices, class_indices, event_counts = np.unique(
        event_classes(buckets, estimates),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    sums = np.stack(
        [np.bincount(class_indices, column) for column in estimates.T], axis=1
    )
    return pa.table(
        {
            "class": classes,
            "bucket": buckets[first_indices],
            "events": event_counts,
            "sums": [*sums],
        }
    )


def _score_block(
    totals: CorpusTotals, weights: np.ndarray, block: _Block, replies: pa.Table
) -> pa.Table:
    counts = [counts for _, counts in block.counts(replies)]
    buckets, estimates = ngram_estimates(counts, block.lengths, totals)
    interpolated_probs = np.einsum("ij,ij->i", weights.take(buckets, axis=0), estimates)
    unigram_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_training": np.full(len(block.lengths), block.role != _SCORED),
            "n_tokens": block.lengths,
            "n_known": run_sums(counts[0] > 0, block.lengths, np.int64),
            "train_tokens": np.full(len(block.lengths), totals.tokens),
            "unigram_score": run_sums(np.log10(unigram_probs), block.lengths),
            "score": run_sums(np.log10(interpolated_probs), block.lengths),
        }
    )
