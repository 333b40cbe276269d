"""Deleted interpolation (Jelinek and Mercer, 1980) on the n-gram counts of a block of documents.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The weights depend on the token's bucket, defined by its longest context seen in
training and the binary exponent of that context's count.
"""

from typing import NamedTuple

import numpy as np

from swapflow.llm.arrays import ODD_CONSTANT, run_starts

MAGNITUDES = 64
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-5


class CorpusTotals(NamedTuple):
    """Document count, token count and vocabulary size of the training corpus."""

    documents: int
    tokens: int | np.ndarray
    vocabulary: int


def lag_values(values: np.ndarray, lengths: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[run_starts(lengths)] = fill_value
    return shifted


def ngram_estimates(
    counts: list[np.ndarray], lengths: np.ndarray, totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and probability estimates, from uniform up to the highest order.

    `counts[n - 1]` holds the training count of the n-gram ending at each token. Its context count
    is the count of the (n-1)-gram ending at the previous token.
    """
    num_tokens = len(counts[0])
    context_counts = [np.broadcast_to(totals.tokens, num_tokens)]
    context_counts += [
        lag_values(lower_order, lengths, totals.documents)
        for lower_order in counts[:-1]
    ]
    buckets = np.zeros(num_tokens, np.int64)
    table = np.empty((num_tokens, len(counts) + 1))
    table[:, 0] = 1 / (totals.vocabulary + 1)
    for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        table[:, order] = count / np.maximum(context_count, 1)
        buckets = np.where(
            context_count > 0, order * MAGNITUDES + np.frexp(context_count)[1], buckets
        )
    return buckets, table


def event_classes(buckets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return keys that group tokens by bucket and by the binary exponents of their estimates.

    The number of classes stays small for any corpus size, and each can be approximated by its mean.
    """
    keys = buckets.astype(np.uint64)
    for column in table.T[1:]:
        magnitude = np.where(column > 0, 2 - np.frexp(column)[1], 0)
        keys = keys * ODD_CONSTANT + magnitude.astype(np.uint64)
    return keys.view(np.int64)


def fit_weights(
    buckets: np.ndarray, table: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit per-bucket mixture weights on held-out tokens using expectation-maximisation.

    `events` holds the token count for each row of `table`. Each bucket also gets a pseudocount of
    one, split evenly among its usable orders, so that none of their weights becomes 0.
    """
    orders = np.arange(table.shape[1])
    usable = orders <= np.repeat(orders, MAGNITUDES)[:, None]
    weights = prior = usable / usable.sum(axis=1, keepdims=True)
    for _ in range(_MAX_ITERATIONS):
        joint = weights[buckets] * table
        expected_counts = joint * (events / joint.sum(axis=1))[:, None]
        bucket_counts = prior + np.stack(
            [np.bincount(buckets, column, len(prior)) for column in expected_counts.T],
            1,
        )
        prev_weights = weights
        weights = bucket_counts / bucket_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
