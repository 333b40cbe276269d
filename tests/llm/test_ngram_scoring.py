"""Test n-gram scores against a count-based Python reference model."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from swapflow.llm import ngram_scoring
from swapflow.llm.interpolation import MAGNITUDES, fit_weights
from swapflow.llm.ngram_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    ascii_lower,
    documents,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, values


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_words(ascii_lower(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, docs: list[Doc]) -> None:
        ngrams = [ngram for doc in docs for ngram in trigrams(doc.text)]
        self.grams = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter(
            ngram[start:-1] for ngram in ngrams for start in range(3)
        )
        self.tokens = len(ngrams)
        self.vocabulary = len({ngram[2] for ngram in ngrams})

    def probability(self, ngram: tuple, weights: np.ndarray) -> float:
        estimates = [1 / (self.vocabulary + 1), 0, 0, 0]
        bucket = 0
        for order in (1, 2, 3):
            if context_count := self.contexts[ngram[-order:-1]]:
                estimates[order] = self.grams[ngram[-order:]] / context_count
                bucket = order * MAGNITUDES + context_count.bit_length()
        return weights[bucket] @ estimates

    def scores(self, text: str | None, weights: np.ndarray) -> tuple:
        counts = [self.grams[ngram[2:]] for ngram in trigrams(text)]
        unigram_score = sum(
            math.log10((n + 1) / (self.tokens + self.vocabulary + 1)) for n in counts
        )
        interpolated_score = sum(
            math.log10(self.probability(ngram, weights)) for ngram in trigrams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            self.tokens,
            unigram_score,
            interpolated_score,
        )


@pytest.fixture(scope="module")
def chained() -> list[Doc]:
    """Generate Markov-chain documents in which each word strongly predicts the next."""
    rng = random.Random(13)
    vocabulary = sorted(set(random_words(rng, 300)))
    transitions = {word: rng.sample(vocabulary, 3) for word in vocabulary}
    texts = [[rng.choice(vocabulary)] for _ in range(150)]
    for words in texts * 80:
        words.append(
            rng.choice(transitions[words[-1]] if rng.random() < 0.8 else vocabulary)
        )
    return [
        Doc(doc_id, " ".join(words).capitalize()) for doc_id, words in enumerate(texts)
    ]


@pytest.mark.usefixtures("any_limits")
def test_scores_match_reference_and_probabilities_sum_to_one(spark, chained):
    docs = [*EDGE_CASE_DOCS, *chained]
    with patch.object(ngram_scoring, "fit_weights", wraps=fit_weights) as fit_spy:
        scored_df = score_documents(documents(spark, docs), col("doc_id") % 4 != 0)
    weights = fit_weights(*fit_spy.call_args.args)

    def is_training_doc(doc: Doc) -> bool:
        return doc.doc_id is not None and doc.doc_id % 4 != 0

    model = ReferenceModel(list(filter(is_training_doc, docs)))
    assert_same_rows(
        scored_df,
        [(d.doc_id, is_training_doc(d), *model.scores(d.text, weights)) for d in docs],
    )
    tokens = [ngram[0] for ngram in model.grams if len(ngram) == 1] + ["unseen"]
    for context in [(0, 0), trigrams(chained[1].text)[9][:2], ("unseen", "unseen")]:
        total = sum(model.probability((*context, token), weights) for token in tokens)
        assert total == pytest.approx(1)


def test_fitted_weights_outperform_uniform_weights_and_unigrams_on_held_out_texts(
    spark, chained
):
    scored_df = score_documents(
        documents(spark, chained), col("doc_id") < 120, tune_every=2
    )
    fitted_score, unigram_score = np.sum(
        values(scored_df.where("NOT in_training"), "score", "unigram_score"), 0
    )
    model = ReferenceModel(chained[:120])
    uniform_weights = fit_weights(np.empty(0, int), np.empty((0, 4)), [])
    assert (
        fitted_score
        > sum(model.scores(doc.text, uniform_weights)[-1] for doc in chained[120:])
        > unigram_score
    )


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.random.default_rng(14).dirichlet(np.ones(50), 3).T
    true_weights = np.array([0.1, 0.3, 0.6])
    bucket = 2 * MAGNITUDES + 5
    weights = fit_weights(
        np.full(50, bucket), components, 1e6 * components @ true_weights
    )
    assert weights[bucket] == pytest.approx(true_weights, abs=0.01)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        documents(spark, [Doc(1, "two words")]), lit(False), order=2
    )
    assert scored_df.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), lit(True)).collect() == []
