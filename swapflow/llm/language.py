"""Language identification using a model trained on labelled documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from swapflow.llm.arrays import block_slices, release_memory
from swapflow.llm.documents import document_key, text, with_fields
from swapflow.llm.subword_model import SubwordModel, train_subword_model
from swapflow.operators.lookup import Dimension
from swapflow.storage.scratch import scratch_scope

UNDETERMINED = "und"

# Vary the passage length so that the model is also trained and calibrated on short texts.
PASSAGE_CHARACTERS = [16, 32, 64, 128, 256, 512]
MAX_PASSAGES_PER_DOCUMENT = 12


@scratch_scope()
def train_language_model(docs: DataFrame, max_passages: int = 12_000) -> SubwordModel:
    """Train a language classifier on up to `max_passages` passages from documents with a `lang`.

    Every language gets the same sample quota, and passages start at random offsets in the text.
    Passages without letters are dropped and the rest are deduplicated. If there is no training
    data, the model has no labels.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", document_key(), "text"
    )
    language_counts = Dimension(labelled.groupBy("lang").count(), "lang")
    language_quota = max_passages / max(1, language_counts.rows.count())
    expected_samples = least(
        language_quota / col("count"), lit(MAX_PASSAGES_PER_DOCUMENT)
    )
    num_samples = floor(expected_samples + _deterministic_uniform("draws")).cast("int")

    length_index = floor(
        _deterministic_uniform("length", "draw") * len(PASSAGE_CHARACTERS)
    )
    length = lit(PASSAGE_CHARACTERS)[length_index]
    max_offset = greatest(F.length(text()) - length, lit(0))
    start = 1 + floor(_deterministic_uniform("start", "draw") * (max_offset + 1)).cast(
        "int"
    )
    passages = (
        language_counts.attach_to(labelled, "inner")
        .where(num_samples > 0)
        .withColumn("draw", explode(sequence(lit(1), num_samples)))
        .select("lang", substring(text(), start, length).alias("passage"))
        .where(col("passage").rlike(r"\p{L}"))
        .distinct()
        .orderBy(xxhash64("passage"), "lang")
        .take(max_passages)
    )
    model = train_subword_model(
        [row.passage for row in passages], [row.lang for row in passages]
    )
    release_memory()
    return model


def _deterministic_uniform(salt: str, *columns: str) -> Column:
    """Return a reproducible uniform value in [0, 1) by hashing `salt`, `doc` and `columns`."""
    return shiftrightunsigned(xxhash64(lit(salt), "doc", *columns), 11) / float(2**53)


def with_language(
    docs: DataFrame, model: SubwordModel, min_score: float = 0.6
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected`, based only on each document's full text.

    The score estimates the probability that the prediction is correct, and predictions below
    `min_score` are rejected. Null texts and texts without letters get `UNDETERMINED` and a score of
    0, as do all texts if the model has no labels. Ties go to the first language by name. Duplicate
    rows get the same prediction. Other columns are preserved unless they share a name with an
    output column, and empty input produces empty output.
    """
    labels = [*model.labels, UNDETERMINED]

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in block_slices(texts):
                label_indices, scores = model.classify(texts[row_slice])
                fields = [
                    pa.array([labels[index] for index in label_indices]),
                    pa.array(scores),
                ]
                yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
            release_memory()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    predictions = with_fields(docs, predict_language.asNondeterministic()(text()))
    return predictions.withColumn("rejected", col("score") < min_score)
