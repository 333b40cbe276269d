"""Texts as flat arrays, for the operators that use numpy inside their tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
ODD_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """The words of several texts in a row, as `codes` into `vocabulary`, with each text's count."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def block_slices(texts: pa.Array) -> list[slice]:
    """Cut texts into runs of about `BLOCK_BYTES`, which bounds the memory that a task needs."""
    if not len(texts):
        return []
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    marks = np.linspace(0, ends[-1], 2 + ends[-1] // BLOCK_BYTES)
    cuts = np.unique(np.searchsorted(ends, marks, side="right"))
    return [slice(start, stop) for start, stop in pairwise(cuts.tolist())]


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose column `text` holds about `BLOCK_BYTES` or less."""
    for batch in batches:
        for rows in block_slices(batch["text"]):
            yield batch[rows]
    release_memory()


def release_memory() -> None:
    """Hand freed memory back, since a Python process lives on while later stages need the room."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    lengths = run_sums(is_word, pc.list_value_length(pieces).to_numpy(), np.int64)
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), lengths)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins if runs of these lengths lie end to end."""
    return np.cumsum(lengths) - lengths


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given runs, one run after the other."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each run of `values`; 0 for an empty one."""
    sums = np.zeros(len(lengths), dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, run_starts(lengths)[filled], dtype=dtype)
    return sums


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of each run of `values`, without copying them."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
