"""Weighted source mixing with an exact word budget per source.

Each source is repeated for as many full epochs as its budget allows. The remainder is filled by
sampling its documents in a hash-based random order. Running sums are computed over range
partitions, so no task has to hold an entire source or the full list of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    element_at,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from swapflow.llm.documents import (
    WORD_PATTERN,
    document_key,
    text,
    word_count,
    workspace,
)
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import CHUNK, SUM, KeyedOrdering
from swapflow.storage.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much each `source` contributes to a mix.

    `weights` maps source names to weights, defaulting to 0 for unlisted sources. A sequence is
    assigned round-robin to the sources sorted by name, nulls last. The total budget is `scale`
    times the corpus word count. Each source is capped at `max_epochs`, and any shortfall is
    redistributed to the other sources by weight. `seed` determines the sampling order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the `doc_id`, `source` and word allocation for each row of `docs`.

    `size` and `source_size` are the word counts of the document and its source, `target` is the
    source's word budget, and `taken` is the number of words the document contributes, including
    repeats. Within a source, `taken` sums to the rounded `target`. Null text has no words, a null
    source is its own source, and duplicate rows are counted separately. Other columns are ignored,
    and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as retain_output:
        plan = _plan_epochs(docs, config).select(
            "place.doc.doc_id",
            "group.source",
            "size",
            "source_size",
            "target",
            (col("epochs") * col("size") + col("extra")).alias("taken"),
        )
        return retain_output(materialize, plan)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample and repeat the rows of `docs` as allocated by `plan_mix`, preserving all columns.

    The last copy sampled from a source has its `text` truncated after the word that fills the
    budget. Documents with no words are dropped. A lookup with one cutoff row per source avoids
    shuffling the text.
    """
    with workspace(docs.sparkSession) as retain_output:
        last_sampled = F.max(when(col("words") > 0, struct("place", "words")))
        cutoffs = (
            _plan_epochs(docs, config)
            .groupBy("group", "epochs", "place")
            .agg(F.sum("extra").alias("words"))
            .groupBy("group", "epochs")
            .agg(last_sampled.alias("cut"))
        )
        keyed_docs = docs.where(text().rlike(WORD_PATTERN)).select(
            *_sampling_keys(config), struct("*").alias("row")
        )
        with_cutoffs = retain_output(
            lambda: Dimension(cutoffs, "group").attach_to(keyed_docs)
        )

    before_cutoff = zeroifnull((col("place") < col("cut.place")).cast("int"))
    repeats = array_repeat(lit(0), (col("epochs") + before_cutoff).cast("int"))
    full_copies = with_cutoffs.select("row", explode(repeats)).select("row")

    # Duplicate rows share a sort key, so the budget remaining at the cutoff can span several copies.
    text_col = col("row.text")
    num_words = word_count(text_col)
    words_left = col("words_left")
    truncated_text = when(
        words_left < num_words, _truncate_to_words(text_col, words_left)
    ).otherwise(text_col)
    cutoff_copies = (
        with_cutoffs.where(col("place") == col("cut.place"))
        .dropDuplicates(["group"])
        .withColumn("words_left", explode(sequence("cut.words", lit(1), -num_words)))
        .select(col("row").withField("text", truncated_text).alias("row"))
    )
    return full_copies.union(cutoff_copies).select("row.*")


def _truncate_to_words(text_col: Column, num_words: Column) -> Column:
    remainder = element_at(
        split(text_col, lit(WORD_PATTERN), (num_words + 1).cast("int")), -1
    )
    return left(text_col, length(text_col) - length(remainder))


def _sampling_keys(config: MixConfig) -> list[Column]:
    """Return a document's non-null source key (`group`) and random sort key (`place`)."""
    sampling_hash = xxhash64(lit(config.seed), document_key()).alias("draw")
    source_key = struct(col("source").cast("string").alias("source"))
    return [
        source_key.alias("group"),
        struct(sampling_hash, document_key()).alias("place"),
    ]


def _plan_epochs(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's full `epochs` and the `extra` words it contributes to the partial epoch."""
    # Duplicate rows are interchangeable, so it is safe to break ties in an arbitrary order.
    tiebreaker = monotonically_increasing_id().alias("tag")
    doc_sizes = materialize(
        docs.select(
            *_sampling_keys(config), tiebreaker, word_count(text()).alias("size")
        )
    )
    sources = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    targets = Dimension(
        _allocate_targets(_with_weights(sources, config.weights), config), "group"
    )

    budget = F.round("target").cast("bigint")
    remainder = zeroifnull(try_mod(budget, col("source_size")))
    epochs = zeroifnull(F.round(try_divide(budget - remainder, "source_size"))).cast(
        "bigint"
    )
    remaining_budget = remainder - (col("size_through") - col("size"))
    extra_words = least("size", greatest(remaining_budget, lit(0)))
    running_sums = _with_running_sums(doc_sizes, ["group"], ["place", "tag"], "size")
    return targets.attach_to(running_sums).withColumns(
        {"epochs": epochs, "extra": extra_words}
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = sources.sparkSession.createDataFrame(
            [((source,), float(weight)) for source, weight in weights.items()],
            "group struct<source: string>, weight double",
        )
        return sources.join(source_weights, "group", "left").fillna({"weight": 0.0})
    name_order = [asc_nulls_last("group.source")]
    ranked = _with_running_sums(
        sources.withColumn("rank", lit(1)), [], name_order, "rank"
    )
    weight_index = (col("rank_through") - 1) % len(weights)
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap-to-weight ratio. For each source, assume all earlier sources
    are saturated and divide the remaining budget by the remaining weight. The maximum of these
    ratios is the final number of words per unit of weight.
    """
    with_caps = sources.withColumn("cap", col("source_size") * float(config.max_epochs))
    saturation_order = [try_divide("cap", "weight").asc_nulls_last(), col("group")]
    running_sums = _with_running_sums(
        with_caps, [], saturation_order, "cap", "weight", "source_size"
    )
    remaining_budget = col("source_size_total") * config.scale - (
        col("cap_through") - col("cap")
    )
    remaining_weight = col("weight_total") - (col("weight_through") - col("weight"))
    (words_per_weight,) = (
        running_sums.where("weight > 0")
        .agg(F.max(try_divide(remaining_budget, remaining_weight)))
        .first()
    )
    target = least("cap", col("weight") * (words_per_weight or 0.0))
    return with_caps.select("group", "source_size", target.alias("target"))


def _with_running_sums(
    df: DataFrame, partition_by: list, order_by: list, *columns: str
) -> DataFrame:
    ordering = KeyedOrdering(partition_by, order_by)
    return ordering.with_running(ordering.in_ranges(df), SUM, *columns).drop(CHUNK)
