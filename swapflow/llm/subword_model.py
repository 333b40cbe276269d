"""A classifier over averaged embeddings of hashed character n-grams (Joulin et al., 2017)."""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swapflow.llm.arrays import (
    ODD_CONSTANT,
    run_indices,
    run_starts,
    run_sums,
    split_words,
)

BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_SUBWORD = 4
EPOCHS = 3
MIN_STEPS = 3000
LEARNING_RATE = 1.0
# Every Nth example is held out from training to calibrate the scores.
CALIBRATION_EVERY = 5


class _Subwords(NamedTuple):
    """Flattened n-gram `buckets` and `letters` for a list of words, with per-word counts."""

    buckets: np.ndarray
    bucket_counts: np.ndarray
    letters: np.ndarray
    letter_counts: np.ndarray


def _subwords(vocabulary: pa.Array) -> _Subwords:
    """Hash the n-grams that contain a letter. Non-letters and word boundaries are encoded as 0."""
    padded_text = "".join(
        f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    padded_lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
    is_letter = np.char.isalpha(code_points.view("<U1"))
    symbols = np.append(code_points * is_letter, np.zeros(LONGEST_SUBWORD, np.uint64))
    remaining_chars = np.repeat(np.cumsum(padded_lengths), padded_lengths) - np.arange(
        len(code_points)
    )

    buckets = np.empty((len(code_points), LONGEST_SUBWORD), np.int32)
    is_valid = np.empty(buckets.shape, bool)
    hashes = np.ones(len(code_points), np.uint64)
    has_letter = np.zeros(len(code_points), bool)
    for offset in range(LONGEST_SUBWORD):
        next_symbols = symbols[offset : offset + len(code_points)]
        hashes = (hashes + next_symbols) * ODD_CONSTANT
        has_letter |= next_symbols > 0
        buckets[:, offset] = hashes >> np.uint64(64 - BUCKET_BITS)
        is_valid[:, offset] = has_letter & (remaining_chars > offset)
    bucket_counts = run_sums(
        is_valid.ravel(), padded_lengths * LONGEST_SUBWORD, np.int64
    )
    letter_counts = run_sums(is_letter, padded_lengths, np.int64)
    return _Subwords(
        buckets[is_valid], bucket_counts, code_points[is_letter], letter_counts
    )


class Calibration(NamedTuple):
    """Temperature scaling where confidence grows with the subword count, up to `most_subwords`."""

    scale: float = 1.0
    power: float = 0.0
    most_subwords: int = 1

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each text's label probabilities from its logits and subword count."""
        length_factor = (
            np.minimum(subword_counts / self.most_subwords, 1.0) ** self.power
        )
        return _softmax(logits * (self.scale * length_factor)[:, None])


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier with a bounded size of `2**BUCKET_BITS` weights per label.

    Both layers are linear, so `votes` stores their product: one logit per label and bucket.
    `alphabet` lists the letters seen in training.
    """

    labels: list[str]
    votes: np.ndarray
    alphabet: np.ndarray
    calibration: Calibration

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's label index (-1 if it has no letters) and a score from 0 to 1.

        The score is the calibrated probability times the fraction of letters seen in training.
        """
        if not self.labels:
            return np.full(len(texts), -1), np.zeros(len(texts))
        words = split_words(pc.utf8_lower(texts))
        subwords = _subwords(words.vocabulary)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return run_sums(word_values[words.codes], words.lengths)

        n_subwords = sum_per_text(subwords.bucket_counts)
        n_letters = sum_per_text(subwords.letter_counts)
        n_known_letters = sum_per_text(
            run_sums(np.isin(subwords.letters, self.alphabet), subwords.letter_counts)
        )
        logit_sums = [
            sum_per_text(
                run_sums(weights[subwords.buckets], subwords.bucket_counts, np.float32)
            )
            for weights in self.votes
        ]
        logits = np.stack(logit_sums, axis=1) / np.maximum(n_subwords, 1)[:, None]
        confidence = self.calibration.probabilities(logits, n_subwords).max(axis=1)
        scores = confidence * n_known_letters / np.maximum(n_letters, 1)
        return np.where(n_letters > 0, logits.argmax(axis=1), -1), scores


def train_subword_model(texts: list[str], labels: list[str]) -> SubwordModel:
    """Fit and calibrate a model. Texts must be in random order and each must contain a letter."""
    label_names, targets = np.unique(np.array(labels, object), return_inverse=True)
    words = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
    subwords = _subwords(words.vocabulary)
    counts = subwords.bucket_counts[words.codes]
    buckets = subwords.buckets[
        run_indices(run_starts(subwords.bucket_counts)[words.codes], counts)
    ]
    n_subwords = run_sums(counts, words.lengths, np.int64)
    examples = np.split(buckets, np.cumsum(n_subwords)[:-1])

    non_empty = np.flatnonzero(n_subwords)
    held_out = non_empty[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]
    train_set = [
        (examples[index], targets[index]) for index in np.setdiff1d(non_empty, held_out)
    ]
    weights = _fit_sgd(train_set, len(label_names))
    logits = np.array([weights[:, examples[index]].mean(axis=1) for index in held_out])
    calibration = _calibrate(logits, n_subwords[held_out], targets[held_out])
    return SubwordModel(
        label_names.tolist(), weights, np.unique(subwords.letters), calibration
    )


def _fit_sgd(examples: list[tuple[np.ndarray, int]], n_labels: int) -> np.ndarray:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero, so unseen subwords contribute nothing to the logits.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(0, 1, (n_labels, DIMENSIONS)).astype(np.float32)
    ngram_bags = []
    for buckets, target in examples:
        bucket_ids, counts = np.unique(buckets, return_counts=True)
        ngram_bags.append(
            (bucket_ids, (counts / len(buckets)).astype(np.float32), target)
        )

    n_steps = max(EPOCHS * len(ngram_bags), MIN_STEPS) if ngram_bags else 0
    for step, sample_index in enumerate(rng.permutation(n_steps)):
        bucket_ids, frequencies, target = ngram_bags[sample_index % len(ngram_bags)]
        bag_embeddings = embeddings.take(bucket_ids, axis=0)
        mean_embedding = frequencies @ bag_embeddings
        gradient = _softmax(output_weights @ mean_embedding)
        gradient[target] -= 1
        gradient *= LEARNING_RATE * (1 - step / n_steps)
        embeddings[bucket_ids] = bag_embeddings - np.outer(
            frequencies, gradient @ output_weights
        )
        output_weights -= np.outer(gradient, mean_embedding)
    return output_weights @ embeddings.T


def _calibrate(
    logits: np.ndarray, subword_counts: np.ndarray, targets: np.ndarray
) -> Calibration:
    """Grid-search for the calibration that maximizes the likelihood of the true labels."""
    if not len(targets):
        return Calibration()

    def log_likelihood(calibration: Calibration) -> float:
        target_probs = calibration.probabilities(logits, subword_counts)[
            np.arange(len(targets)), targets
        ]
        return np.log(target_probs + 1e-6).sum()

    grid = product(np.geomspace(0.1, 10, 21).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0))
    return max(
        (Calibration(*params, int(subword_counts.max())) for params in grid),
        key=log_likelihood,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
