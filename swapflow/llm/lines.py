"""Line-level near-duplicate removal using an exact set similarity join.

Each line is treated as a set of words. With words sorted rarest first, two similar lines must share
a word in their prefixes. Only pairs that pass this prefix filter, plus the length and positional
filters, are fully verified (Xiao, Wang, Lin and Yu, 2008). A bitmap filter prunes most false
positives without reading the words (Sandes, Teodoro and Melo, 2020).
"""

import json
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log2,
    ltrim,
    nth_value,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swapflow.functions.columns import temp_column_name
from swapflow.llm.documents import document_key, let, text, with_results, workspace
from swapflow.llm.tiles import tiled_join
from swapflow.operators.lookup import Dimension
from swapflow.session import temporary_settings
from swapflow.storage.scratch import materialize

# Hash cells for counting word frequencies. The word order affects speed, not correctness.
RARITY_CELLS = 2**19
# Tokens in more prefixes than this are hot keys and bypass the self-join, which can't handle skew.
CROWDED_LINES = 20_000
CROWD_SAMPLE_EVERY = 100
LEADERS_PER_WORD = 2
# Split the tokens across this many join passes so only one pass's shuffle is on disk at a time.
JOIN_PASSES = 2

_PAGE_CELLS = 2**10
_HASH_BITS = 25
_SKETCH_COLUMNS = ["size", "bits", "odd_bits"]
_SIGNATURE_COLUMNS = ["digest", *_SKETCH_COLUMNS]
_LOCATION_COLUMNS = ["doc_id", "text_hash", "number"]
# A 64-bit bitmap is not selective for lines with more words, so their bitmap is split in two.
_WORDS_PER_BITMAP = 80
_OTHER_WHITESPACE = "\t\v\f\r"
_PREFIX_SETTINGS = {
    # Each task would repeatedly hash the entire rarity table and find no common subexpression.
    "spark.sql.subexpressionElimination.enabled": "false",
    # Hashes rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
    "parquet.enable.dictionary": "false",
}


def drop_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines similar to an earlier line from each `text`, and add `removed_lines`.

    Lines are split on line feeds and numbered from 0. Two lines are similar if the Jaccard index of
    their case-sensitive word sets is at least `threshold`. An earlier line is one in an earlier
    document or earlier in the same document, even if that line is also removed. Lines with no words
    are always kept, and null text stays null.

    A null `doc_id` sorts first, and ties on `doc_id` are broken by a hash of the text. Duplicate
    rows count as one document and all get the same result. Other columns are preserved, and empty
    input produces empty output.
    """
    min_similarity = Fraction(str(threshold))
    removed_col = temp_column_name()
    if not 0 < min_similarity <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed_docs = docs.select(document_key(), text().alias("text"))
    with workspace(docs.sparkSession) as retain_output:
        duplicates = _find_duplicate_lines(
            keyed_docs, min_similarity.limit_denominator(10**6)
        )
        line_numbers = sort_array(collect_set("line.number")).alias(removed_col)
        annotated = retain_output(
            with_results, docs, duplicates.groupBy("line.doc").agg(line_numbers)
        )

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_col
        )
        return concat_ws(
            "\n", transform(remaining_numbers, lambda number: lines[number])
        )

    deduped_text = when(
        col(removed_col).isNotNull(), let(split("text", "\n"), concat_remaining_lines)
    )
    updates = {
        "text": coalesce(deduped_text, "text"),
        "removed_lines": coalesce(removed_col, array()),
    }
    return annotated.withColumns(updates).drop(removed_col)


def _find_duplicate_lines(keyed_docs: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return every `line` with an earlier match. Exact duplicates bypass the similarity join."""
    hashed = _hash_lines(_explode_lines(keyed_docs)).persist(StorageLevel.DISK_ONLY)
    try:
        distinct_lines, exact_duplicates = _split_exact_duplicates(
            hashed, _prefix_tokens(_rarity_levels(hashed), min_similarity)
        )
    finally:
        hashed.unpersist(blocking=True)
    candidates = _find_candidates(distinct_lines, min_similarity)
    return exact_duplicates.union(
        _match_candidates(
            candidates, _candidate_text_lookup(keyed_docs, candidates), min_similarity
        )
    )


def _split_exact_duplicates(
    hashed: DataFrame, prefix: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each line's first occurrence with its `prefix`, and the `line` keys of duplicates."""
    signature = struct(*_SIGNATURE_COLUMNS).alias("set")
    groups = hashed.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min("line").alias("first"), count("*").alias("copies")
    )
    with workspace(hashed.sparkSession) as retain_output:
        first_occurrences = Dimension(
            groups.where("copies > 1").select(signature, "first"), "set"
        )
        duplicates = first_occurrences.attach_to(
            hashed.select(signature, "line"), "inner"
        ).where("line != first")
        distinct_lines = first_occurrences.attach_to(
            hashed.select("*", signature)
        ).where("first IS NULL OR line = first")
        with temporary_settings(hashed.sparkSession, _PREFIX_SETTINGS):
            distinct_lines = retain_output(
                materialize,
                distinct_lines.select(
                    "line", *_SIGNATURE_COLUMNS, prefix.alias("prefix")
                ),
            )
        return distinct_lines, retain_output(materialize, duplicates.select("line"))


def _normalize_whitespace() -> Column:
    """Replace whitespace other than line feeds with spaces, as a single-byte split is fastest."""
    has_other_whitespace = greatest(*map(col("text").contains, _OTHER_WHITESPACE))
    normalized = regexp_replace("text", f"[{_OTHER_WHITESPACE}]", " ")
    return when(has_other_whitespace, normalized).otherwise(col("text"))


def _distinct_words(line_text: Column) -> Column:
    """Return the distinct words of a line."""
    return array_except(split(line_text, " "), array(lit("")))


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its key (`line`) and text (`wording`)."""
    return (
        keyed_docs.select(
            "doc",
            posexplode(split(_normalize_whitespace(), "\n")).alias("number", "wording"),
        )
        .where(ltrim("wording") != "")
        .select(struct("doc", "number").alias("line"), "wording")
    )


def _rarity_cell(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(RARITY_CELLS - 1)


def _rarity_levels(hashed: DataFrame) -> list[int]:
    """Return the line frequency of the words in each hash cell, log-scaled and capped at 63."""
    # Each task emits a count for nearly every cell, so fewer tasks mean a much smaller shuffle.
    num_partitions = hashed.sparkSession.sparkContext.defaultParallelism
    level = least(floor(1.5 * log2("count")), lit(63))
    pages = (
        hashed.coalesce(num_partitions)
        .select(explode("hashes").alias("word_hash"))
        .groupBy(_rarity_cell(col("word_hash")).alias("cell"))
        .count()
        .groupBy(floor(col("cell") / _PAGE_CELLS))
        .agg(collect_list(col("cell") * 64 + level))
    )
    # Size the aggregation's first-level hash map to fit all cells, so each word costs one probe.
    hash_map_settings = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}
    with temporary_settings(hashed.sparkSession, hash_map_settings):
        page_rows = pages.collect()
    levels = [0] * RARITY_CELLS
    for _, page in page_rows:
        for entry in page:
            levels[entry // 64] = entry % 64
    return levels


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Compute each line's `_SIGNATURE_COLUMNS` and the `hashes` used to count and sort its words.

    Colliding words keep separate array entries, so a hash collision can only add candidates.
    """
    zero, one = (lit(bit).cast("bigint") for bit in (0, 1))

    def flip_bit(bitmap: Column, word_hash: Column) -> Column:
        # shiftleft uses only the low six bits of the shift distance.
        return bitmap.bitwiseXOR(call_function("shiftleft", one, word_hash))

    def flip_bit_if_odd_half(bitmap: Column, word_hash: Column) -> Column:
        return when(word_hash.bitwiseAND(64) == 0, bitmap).otherwise(
            flip_bit(bitmap, word_hash)
        )

    hashes = transform(
        _distinct_words(col("wording")), lambda word: F.hash(word)
    ).alias("hashes")
    size = F.size("hashes").cast("bigint")
    odd_bits = when(
        size > _WORDS_PER_BITMAP, aggregate("hashes", zero, flip_bit_if_odd_half)
    )
    return lines.select("line", xxhash64("wording").alias("digest"), hashes).select(
        "*",
        size.alias("size"),
        aggregate("hashes", zero, flip_bit).alias("bits"),
        odd_bits.otherwise(zero).alias("odd_bits"),
    )


def _prefix_tokens(levels: list[int], min_similarity: Fraction) -> Column:
    """Return a hashed line's prefix tokens: word hashes with the rarity level in the high bits."""
    level_lookup = from_json(lit(json.dumps(levels, separators=",:")), "array<int>")

    def encode_token(word_hash: Column) -> Column:
        # Spark sorts an array without boxing only if its elements are non-nullable.
        level_bits = shiftleft(
            coalesce(level_lookup[_rarity_cell(word_hash)], lit(0)), _HASH_BITS
        )
        return level_bits.bitwiseOR(shiftrightunsigned(word_hash, 32 - _HASH_BITS))

    max_mismatches = floor(
        col("size")
        * (min_similarity.denominator - min_similarity.numerator)
        / min_similarity.denominator
    )
    return F.slice(
        sort_array(transform("hashes", encode_token)), 1, max_mismatches.cast("int") + 1
    )


def _meets_similarity_threshold(
    overlap: Column, total_size: Column, min_similarity: Fraction
) -> Column:
    """Check the Jaccard threshold for two sets, given their overlap and the sum of their sizes."""
    return (
        overlap * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * min_similarity.numerator
    )


def _passes_candidate_filters(min_similarity: Fraction) -> Column:
    """Check the bitmap, length and positional filters for entries `a` and `b` of the same token."""
    total_size = col("a.size") + col("b.size")

    def passes_bitmap_filter(hamming_distance: Column) -> Column:
        return _meets_similarity_threshold(
            shiftright(total_size - hamming_distance, 1), total_size, min_similarity
        )

    bits_xor = expr("a.bits ^ b.bits")
    odd_bits_xor = expr("a.odd_bits ^ b.odd_bits")
    split_distance = bit_count(odd_bits_xor) + bit_count(
        bits_xor.bitwiseXOR(odd_bits_xor)
    )
    min_size = least("a.size", "b.size")
    return (
        passes_bitmap_filter(bit_count(bits_xor))
        & _meets_similarity_threshold(min_size, total_size, min_similarity)
        & _meets_similarity_threshold(
            least("a.rest", "b.rest"), total_size, min_similarity
        )
        & ((min_size <= _WORDS_PER_BITMAP) | passes_bitmap_filter(split_distance))
    )


def _find_candidates(distinct_lines: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the prefix entries that pass the candidate filters against any other line.

    A semi join avoids enumerating pairs. All entries of a hot token are treated as candidates, and
    `strips` is the number of salt buckets to spread them across.
    """
    prefixes = distinct_lines.select("*", posexplode("prefix").alias("place", "token"))
    sampled = prefixes.where(col("digest") % CROWD_SAMPLE_EVERY == 0).groupBy("token")
    num_salts = ceil(count("*") * CROWD_SAMPLE_EVERY / CROWDED_LINES).alias("strips")
    hot_tokens = Dimension(sampled.agg(num_salts).where("strips > 1"), "token")

    # Flat rows are smaller. Both join sides use every column, so they reuse a single shuffle.
    remaining_tokens = (col("size") - col("place")).alias("rest")
    entries = prefixes.select(
        "token", *_SKETCH_COLUMNS, "line.doc.*", "line.number", remaining_tokens
    )
    same_line = expr(
        " AND ".join(f"a.{name} <=> b.{name}" for name in _LOCATION_COLUMNS)
    )
    join_condition = (
        expr("a.token = b.token")
        & _passes_candidate_filters(min_similarity)
        & ~same_line
    )

    def build_join_pass(pass_index: int) -> DataFrame:
        pass_entries = entries.where(col("token") % JOIN_PASSES == pass_index)
        non_skewed = hot_tokens.attach_to(pass_entries, "left_anti")
        matched = non_skewed.alias("a").join(
            non_skewed.alias("b"), join_condition, "left_semi"
        )
        return matched.withColumn("strips", lit(1))

    parts = [
        materialize(build_join_pass(pass_index)) for pass_index in range(JOIN_PASSES)
    ]
    if not hot_tokens.rows.isEmpty():
        parts.append(materialize(hot_tokens.attach_to(entries, "inner")))
    candidates = reduce(DataFrame.unionByName, parts)
    line_key = struct(struct("doc_id", "text_hash").alias("doc"), "number").alias(
        "line"
    )
    return candidates.select(
        "token", "strips", struct(line_key, *_SKETCH_COLUMNS, "rest").alias("entry")
    )


def _candidate_text_lookup(keyed_docs: DataFrame, candidates: DataFrame) -> Dimension:
    """Map each candidate `line` to its `wording`, re-read to avoid storing every line's text."""
    numbers_by_doc = candidates.groupBy("entry.line.doc").agg(
        collect_set("entry.line.number").alias("numbers")
    )

    def select_candidate_lines(lines: Column) -> Column:
        return transform("numbers", lambda number: struct(number, lines[number]))

    numbered_lines = inline(
        let(split(_normalize_whitespace(), "\n"), select_candidate_lines)
    )
    line_texts = (
        Dimension(numbers_by_doc, "doc")
        .attach_to(keyed_docs, "inner")
        .select("doc", numbered_lines.alias("number", "wording"))
        .select(struct("doc", "number").alias("line"), "wording")
    )
    return Dimension(line_texts.distinct(), "line")


def _match_candidates(
    candidates: DataFrame, text_lookup: Dimension, min_similarity: Fraction
) -> DataFrame:
    """Return the candidate lines that have a verified earlier match.

    One match is enough, so each line is first compared with the earliest few lines for each of its
    tokens (the leaders). This resolves large groups of near-duplicates. Only lines that are still
    unmatched and have unchecked earlier lines are joined against all other candidates.
    """
    salt = pmod(xxhash64("entry.line"), "strips")
    token_window = Window.partitionBy("token", salt).orderBy("entry.line")
    preceding_window = token_window.rowsBetween(Window.unboundedPreceding, -1)
    leaders = [
        nth_value("entry", n + 1).over(preceding_window)
        for n in range(LEADERS_PER_WORD)
    ]
    has_untried = (col("strips") > 1) | (
        count("*").over(preceding_window) > LEADERS_PER_WORD
    )
    is_candidate = _passes_candidate_filters(min_similarity) & expr("b.line < a.line")
    leader_comparisons = materialize(
        candidates.select(
            "token",
            col("entry").alias("a"),
            array(*leaders).alias("leaders"),
            has_untried.alias("has_untried"),
        )
        .select("*", posexplode("leaders").alias("rank", "b"))
        .select(
            when(is_candidate, _candidate_pair()).alias("pair"),
            when(expr("has_untried AND rank = 0"), struct("token", "a")).alias("probe"),
        )
        .dropna(how="all")
    )
    matched = Dimension(
        _verify_pairs(
            leader_comparisons.where("pair IS NOT NULL"), text_lookup, min_similarity
        ),
        "line",
    )

    probes = leader_comparisons.where("probe IS NOT NULL").select(
        "probe.*", "probe.a.line"
    )
    unmatched = materialize(matched.attach_to(probes, "left_anti").drop("line"))
    entries = candidates.select("token", col("entry").alias("b"))
    remaining_pairs = tiled_join(unmatched, entries, "token", is_candidate).select(
        _candidate_pair().alias("pair")
    )
    return matched.rows.union(
        _verify_pairs(remaining_pairs, text_lookup, min_similarity)
    )


def _candidate_pair() -> Column:
    """Build a struct of the fields needed to verify entry `a` against the earlier entry `b`."""
    total_size = col("a.size") + col("b.size")
    return struct(
        col("a.line").alias("later"), col("b.line"), total_size.alias("sizes")
    )


def _verify_pairs(
    pairs: DataFrame, text_lookup: Dimension, min_similarity: Fraction
) -> DataFrame:
    """Return the later `line` of each `pair` whose word sets meet the similarity threshold."""
    distinct_pairs = materialize(pairs.select("pair.*").distinct())
    with_earlier_text = text_lookup.attach_to(distinct_pairs, "inner").select(
        col("later").alias("line"), "sizes", col("wording").alias("earlier")
    )
    common_words = array_intersect(split("wording", " "), split("earlier", " "))
    overlap = F.size(array_remove(common_words, "")).cast("bigint")
    is_similar = _meets_similarity_threshold(overlap, col("sizes"), min_similarity)
    return (
        text_lookup.attach_to(with_earlier_text, "inner")
        .where(is_similar)
        .select("line")
        .distinct()
    )
