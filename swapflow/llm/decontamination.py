"""Detect documents contaminated with benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from swapflow.llm.documents import let, text, with_results, word_count, workspace
from swapflow.llm.phrase_index import INDEXED_WORD_PATTERN, PhraseIndex, terms
from swapflow.operators.lookup import Dimension
from swapflow.storage.scratch import materialize, create_scratch_folder


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Add columns describing each document's overlap with the `text` of the `benchmark` items.

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter.
    `n_hit` counts how many of a document's `n_words` are covered by an exact window match. The
    document is `contaminated` if they make up at least `min_hit_percent` of its words. `items`
    lists the `item_id`s with an exact match as sorted strings, and `near_items` lists the other
    items that match with each word at most `slop` positions off.

    Null texts and texts without words never match, on either side. Duplicate items count once. An
    item with a null id counts towards `n_hit` but is not listed. Duplicate documents each receive
    the result, even with a null id. Other columns are preserved unless they share a name with an
    output column, and empty input produces empty output.
    """
    spark = docs.sparkSession
    with workspace(spark) as run_in_outer_scope:
        index = PhraseIndex.build(
            docs, f"{create_scratch_folder(spark, 'index')}/postings"
        )
        windows = materialize(_benchmark_windows(benchmark, window_size))
        matches = index.search(windows.select("phrase", "terms").distinct(), slop)
        results = _matched_items(matches, windows).join(
            _count_hits(matches), "doc", "left"
        )
        checked = run_in_outer_scope(with_results, docs, results)

    counts = {
        "n_words": word_count(text(), INDEXED_WORD_PATTERN),
        "n_hit": zeroifnull("n_hit"),
    }
    item_lists = {name: coalesce(name, array()) for name in ("items", "near_items")}
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return checked.withColumns(counts | item_lists).withColumn(
        "contaminated", is_contaminated
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_size))

    item = col("item_id").cast("string").alias("item")
    return (
        benchmark.select(
            item, explode(let(terms(text()), sliding_windows)).alias("terms")
        )
        .where(size("terms") > 0)
        .withColumn("phrase", xxhash64("terms"))
    )


def _count_hits(matches: DataFrame) -> DataFrame:
    position = explode(sequence("start", col("start") + col("length") - 1))
    hit_positions = matches.where("distance = 0").select(
        "doc", position.alias("position")
    )
    return hit_positions.groupBy("doc").agg(count_distinct("position").alias("n_hit"))


def _matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    def collect_items(condition: str) -> Column:
        return sort_array(collect_list(when(expr(condition), col("item"))))

    min_distance = F.min("distance").alias("distance")
    return (
        Dimension(windows.select("phrase", "item").distinct(), "phrase")
        .attach_to(matches.groupBy("doc", "phrase").agg(min_distance), "inner")
        .groupBy("doc", "item")
        .agg(min_distance)
        .groupBy("doc")
        .agg(
            collect_items("distance = 0").alias("items"),
            collect_items("distance > 0").alias("near_items"),
        )
    )
