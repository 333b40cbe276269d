"""Test language identification on held-out texts."""

import random

import numpy as np
import pytest

from swapflow.llm.language import UNDETERMINED, train_language_model, with_language
from swapflow.llm.subword_model import SubwordModel
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, random_text
from tests.support.compare import values

# Synthetic languages with the same alphabet but different letter frequencies.
LETTERS = {"aa": "aeiklmnostu", "bb": "aaaeiklmmmnostu", "cc": "aeikkklmnooostu"}


def generate_docs(seed: int, n_docs: int, n_words: int) -> list[Doc]:
    rng = random.Random(seed)
    languages = rng.choices(list(LETTERS), k=n_docs)
    return [
        Doc(i, random_text(rng, n_words, LETTERS[lang]), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark) -> SubwordModel:
    return train_language_model(
        documents(spark, [*EDGE_CASE_DOCS, *generate_docs(9, 600, 300)])
    )


def test_long_texts_are_classified_correctly_and_accepted(spark, model):
    predictions_df = with_language(documents(spark, generate_docs(10, 200, 200)), model)
    assert predictions_df.where("lang_pred = lang AND NOT rejected").count() >= 198


def test_short_text_scores_are_calibrated_and_rejection_improves_accuracy(spark, model):
    predictions = with_language(
        documents(spark, generate_docs(11, 3000, 6)), model
    ).collect()
    outcomes = [
        (row.lang == row.lang_pred, row.score, row.rejected) for row in predictions
    ]
    correct, scores, rejected = np.array(outcomes).T
    assert abs(scores.mean() - correct.mean()) < 0.06
    assert correct[rejected == 0].mean() > correct[rejected == 1].mean() + 0.15


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(12)
    text = f"{random_text(rng, 5000, LETTERS['bb'])} {random_text(rng, 50_000, LETTERS['cc'])}"
    assert values(
        with_language(documents(spark, [Doc(1, text)]), model), "lang_pred"
    ) == ["cc"]


@pytest.mark.usefixtures("any_limits")
def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = [
        *EDGE_CASE_DOCS,
        Doc(1, "12 + 3 = \U0001f600"),
        Doc(2, "это совсем другой язык " * 50),
    ]
    predictions = with_language(documents(spark, docs), model).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == UNDETERMINED} == {
        1,
        9001,
        9002,
        9003,
    }
    assert {row.doc_id for row in predictions if row.rejected} >= {
        1,
        2,
        9001,
        9002,
        9003,
    }


def test_model_without_training_examples_predicts_undetermined(spark):
    model = train_language_model(
        documents(spark, [Doc(1, "no label", None), Doc(2, "123")])
    )
    predictions_df = with_language(documents(spark, [Doc(1, "words")]), model)
    assert values(predictions_df, "lang_pred", "score", "rejected") == [
        (UNDETERMINED, 0, True)
    ]
    assert with_language(documents(spark, []), model).collect() == []
