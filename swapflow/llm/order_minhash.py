"""Order MinHash sketching and banded alignment of individual texts.

A text is represented as a sequence of word shingles. Each shingle is labelled with its occurrence
index, so repetitions are taken into account. A signature selects the few labelled shingles with the
lowest hashes and combines them in text order, which makes it sensitive to reordered passages
(Marçais, DeBlasio, Pandey and Kingsford, 2019).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swapflow.llm.arrays import (
    ODD_CONSTANT,
    run_indices,
    run_starts,
    mix64,
    split_words,
    hash_words,
)

# Maximum number of array cells held in memory per sketching or alignment step.
_CELLS = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Similarity is 1 minus the edit distance between two shingle sequences, normalized by the longer
    length, and must be at least `threshold`. Two texts are a candidate pair if they match on any of
    their `signatures`, each built from `picks` shingles. With the defaults, the false negative rate
    is about one in 7,000 at a similarity of exactly 0.8, and one in ten billion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 4
    signatures: int = 40

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Hash each text's shingles, ignoring case and spacing. A short text yields one shingle."""
        words = split_words(pc.utf8_lower(texts))
        padded_lengths = np.maximum(words.lengths, self.shingle_words)
        starts = run_starts(padded_lengths)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[run_indices(starts, words.lengths)] = hash_words(words.vocabulary)[
            words.codes
        ]
        hashes = padded
        for offset in range(1, self.shingle_words):
            hashes = hashes[:-1] * ODD_CONSTANT + padded[offset:]
        hashes, stops = mix64(hashes), starts + padded_lengths - self.shingle_words + 1
        return [hashes[start:stop] for start, stop in zip(starts, stops)]

    @cached_property
    def _orders(self) -> np.ndarray:
        return mix64(np.arange(1, self.signatures + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signatures of one text from its shingles."""
        occurrence_hashes = hash_shingle_occurrences(shingles)
        n_selected = min(self.picks, len(shingles))
        positions = np.empty((self.signatures, n_selected), np.int64)
        batch_size = max(1, _CELLS // len(occurrence_hashes))
        for start in range(0, self.signatures, batch_size):
            ranks = self._orders[start : start + batch_size, None] * occurrence_hashes
            positions[start : start + batch_size] = np.argpartition(
                ranks, n_selected - 1, axis=1
            )[:, :n_selected]
        signatures = self._orders
        for selected in shingles[np.sort(positions, axis=1)].T:
            signatures = signatures * ODD_CONSTANT + selected
        return signatures

    def are_near(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        max_length = max(len(a), len(b))
        min_matches = math.ceil(self.threshold * max_length - 1e-9)
        return np.isin(a, b).sum() >= min_matches and within_edit_distance(
            a, b, max_length - min_matches
        )


def hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of its earlier occurrences."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    prior_counts = np.empty_like(shingles)
    prior_counts[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(shingles + prior_counts * ODD_CONSTANT)


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether hash sequences `a` and `b` are within Levenshtein distance `max_edits`.

    For each edit count, extend the diagonals of the alignment matrix as far as possible, restricted
    to the band from which the final cell is still reachable (Ukkonen, 1985).
    """
    n_rows, n_cols = len(a), len(b)
    end_diagonal = n_cols - n_rows
    if abs(end_diagonal) > max_edits:
        return False
    a = np.append(a, ~np.uint64(0))
    b = np.append(b, ~np.uint64(1))
    centre = max_edits + 1
    furthest_rows = np.full(2 * max_edits + 3, -2 - max_edits)
    furthest_rows[centre] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        low = max(-edits, end_diagonal - remaining, -n_rows)
        high = min(edits, end_diagonal + remaining, n_cols)
        diagonals = np.arange(low, high + 1)
        band = furthest_rows[centre + low - 1 : centre + high + 2]
        next_rows = np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2])
        next_rows = np.minimum(next_rows, np.minimum(n_rows, n_cols - diagonals))
        band[1:-1] = _extend_diagonals(a, b, next_rows, diagonals)
        if furthest_rows[centre + end_diagonal] == n_rows:
            return True
    return False


def _extend_diagonals(
    a: np.ndarray, b: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance each diagonal to its next mismatch. `a` and `b` end in sentinels that never match."""
    active = np.flatnonzero(a[rows] == b[rows + diagonals])
    stride = 16
    while active.size:
        stride = min(4 * stride, max(1, _CELLS // active.size))
        indices = rows[active, None] + np.arange(stride)
        matches = a.take(indices, mode="clip") == b.take(
            indices + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
    return rows
