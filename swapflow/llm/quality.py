"""Document quality filtering with interpretable rules learned from labelled examples."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from swapflow.llm.decision_list import DecisionList, learn_decision_list
from swapflow.llm.documents import WORD_PATTERN, let, text, with_fields

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratio features available to the rules, as (numerator, denominator) column names.
RATIO_FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_line_words": ("n_words", "n_lines"),
}
FEATURES = ["n_words", *RATIO_FEATURES]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add full-text counts, the `RATIO_FEATURES` derived from them, and `base_failed`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are
    ignored; `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words
    covered by a repeated trigram. `base_failed` flags texts rejected as too short or too repetitive
    regardless of the rules. For a null or empty text it is true and all statistics are 0.
    """
    words = regexp_extract_all(text(), lit(WORD_PATTERN), 0)
    lines = F.filter(split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    with_counts = with_fields(
        docs, let(words, lambda ws: let(lines, lambda ls: _text_counts(ws, ls)))
    )
    ratios = {
        name: zeroifnull(try_divide(*operands))
        for name, operands in RATIO_FEATURES.items()
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    too_short = col("n_words") < MIN_WORDS
    return with_counts.withColumns(ratios | {"base_failed": too_short | too_repetitive})


def _text_counts(words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text(), lit(r"[#*$%&|<>]")),
        "n_capitals": regexp_count(text(), lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text(), lit(r"[^\p{L}\s]")),
        "n_distinct_words": size(array_distinct(words)),
        "n_repeat_words": _words_in_repeated_ngrams(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to find duplicates in O(n log n).

    The first pass sorts integers that pack each trigram's hash and start position. Only trigrams
    that share a hash are then expanded to strings and sorted again.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def pack_trigram(_word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("run"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _entries_with_duplicate_key(
        transform(start_words, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    starts = _entries_with_duplicate_key(
        transform(candidates, unpack_trigram), lambda entry: entry["run"]
    )["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _entries_with_duplicate_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries with a duplicate `key`. Sorting the entries must also order them by key."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def matches_adjacent_key(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, matches_adjacent_key)

    return let(sort_array(entries), filter_to_duplicates)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject the documents whose `quality` in `labels` is 0.

    Training uses at most `max_examples` labelled documents, sampled by a hash of `doc_id`. Label
    rows with nulls or no matching document are ignored, as are texts that fail the base check.
    Duplicate rows count once. If there are no examples, no rules are learned.
    """
    sample = (
        labels.select("doc_id", (col("quality") == 0).alias("bad"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "bad")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = (
        with_text_statistics(labelled)
        .select("doc_id", "base_failed", "bad", *FEATURES)
        .distinct()
        .orderBy(xxhash64("doc_id"), "bad", *FEATURES)
        .take(max_examples)
    )
    training_rows = [example for example in examples if not example.base_failed]
    features = {
        name: np.array([row[name] for row in training_rows], float) for name in FEATURES
    }
    return learn_decision_list(
        features, np.array([row.bad for row in training_rows], bool)
    )


def with_quality_verdict(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, the first `rule` that rejects the text (if any), and a `kept` flag.

    A document is kept if it passes the base check and no rule rejects it. Each row, including
    duplicates, is evaluated independently on its full text, without a shuffle. Input columns are
    preserved unless an added column has the same name. Empty input produces empty output.
    """
    evaluated = with_text_statistics(docs).withColumn("rule", rules.first_match())
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())
