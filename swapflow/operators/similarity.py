"""Set similarity join: generate candidate pairs with MinHash LSH, then verify them exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from swapflow.operators.lookup import Dimension
from swapflow.operators.pairs import bucket_pairs, group_identical_sets, shared_items
from swapflow.operators.ranking import with_cumulative_counts
from swapflow.storage.scratch import materialize

BINS = 3
# Worst-case false negative rate for a qualifying pair; far lower for larger or more similar sets.
MAX_MISS_PROBABILITY = 0.005
# Maximum bucket size for all-pairs comparison.
SMALL_BUCKET = 32
_BANDS_PER_ROW = 12


def find_similar_pairs(items: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find `member` pairs whose `item` sets have a Jaccard similarity of at least `threshold`.

    Sets with fewer than `min_size` items are ignored. Returns `member_a`, `member_b`, `shared` and
    `similarity`, all exact. False negatives are possible, but identical sets are always found.
    """
    num_bands = bands_needed(threshold, min_size)
    items = materialize(items.select("member", "item").distinct())
    sets = materialize(group_identical_sets(items, ["item"], min_size))
    unique_sets = sets.where(col("member") == col("representative")).select(
        "member", "size"
    )

    size_filter = col("a.size") >= threshold * col("b.size")
    candidates = _candidate_pairs(
        items.join(unique_sets.hint("merge"), "member"), threshold, num_bands
    )
    similarity = col("shared") / (col("a.size") + col("b.size") - col("shared"))
    verified = (
        shared_items(candidates.where(size_filter).distinct(), items, ["item"])
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
        .where(similarity >= threshold)
    )
    return _expand_representative_pairs(verified, sets).select(
        least("a.member", "b.member").alias("member_a"),
        greatest("a.member", "b.member").alias("member_b"),
        "shared",
        similarity.alias("similarity"),
    )


def bands_needed(threshold: float, min_size: int) -> int:
    """Return the LSH band count that keeps the per-pair miss rate within `MAX_MISS_PROBABILITY`."""
    min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
    if min_overlap < BINS:
        raise ValueError(
            f"Similar sets must share {BINS} items: raise threshold or min_size."
        )
    union_size = min_overlap / threshold
    p_bins_filled = max(
        1 - BINS * (1 - 1 / BINS) ** union_size, math.factorial(BINS) / BINS**BINS
    )
    p_minima_match = math.prod(
        (min_overlap - i) / (union_size - i) for i in range(BINS)
    )
    return math.ceil(
        math.log(MAX_MISS_PROBABILITY) / math.log1p(-p_bins_filled * p_minima_match)
    )


def _candidate_pairs(items: DataFrame, threshold: float, num_bands: int) -> DataFrame:
    """Return candidate pairs as (`size`, `member`) structs `a` and `b`, with `a.size <= b.size`.

    A few frequently co-occurring items can fill a bucket with sets that have nothing else in
    common, so members of large buckets are compared by prefix filtering on their rare items.
    """
    buckets = materialize(_band_buckets(items, num_bands))
    shared_buckets = materialize(buckets.groupBy("bucket").count().where("count > 1"))
    entries = materialize(buckets.join(shared_buckets, "bucket"))
    is_small = col("count") <= SMALL_BUCKET

    candidates = bucket_pairs(entries.where(is_small).drop("count"), ["bucket"])
    if entries.where(~is_small).isEmpty():
        return candidates
    large_bucket_items = items.join(
        entries.where(~is_small).select("member").distinct(), "member"
    )
    return candidates.union(
        _prefix_filter_candidates(materialize(large_bucket_items), threshold)
    )


def _band_buckets(items: DataFrame, num_bands: int) -> DataFrame:
    """Compute an LSH `bucket` per member and band from `BINS` distinct items of the member's set.

    Each band hashes the items into bins and keeps each bin's minimum (one-permutation hashing; Li,
    Owen and Zhang, 2012). Unlike with independent MinHashes, a single item cannot determine a whole
    band, so a near-universal item does not send most members to the same bucket.
    """

    def min_hash_per_bin(hash_col: str) -> Column:
        bin_exprs = [
            f"if(pmod({hash_col}, {BINS}) = {i}, {hash_col}, NULL)" for i in range(BINS)
        ]
        return array(*[F.min(expr(bin_expr)) for bin_expr in bin_exprs])

    first_bands = sequence(lit(1), lit(num_bands), lit(_BANDS_PER_ROW))
    band_hashes = {
        f"rank{band}": xxhash64("seed", lit(band)) for band in range(_BANDS_PER_ROW)
    }
    return (
        items.withColumn("first_band", explode(first_bands))
        .withColumn("seed", xxhash64("item", "first_band"))
        .withColumns(band_hashes)
        .groupBy("member", "size", "first_band")
        .agg(explode(array(*map(min_hash_per_bin, band_hashes))).alias("minima"))
        .where(forall("minima", isnotnull))
        .select(xxhash64("minima").alias("bucket"), "size", "member")
    )


def _prefix_filter_candidates(items: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the similar pairs (prefix filtering; Bayardo, Ma and Srikant, 2007).

    Similar sets have a known minimum overlap. With items sorted by ascending frequency, the rarest
    shared item precedes the rest of that overlap, so it falls within a bounded prefix of both sets.
    """
    item_counts = Dimension(
        items.groupBy("item").agg(count("*").alias("holders")), "item"
    )
    items_with_counts = item_counts.attach_to(items).withColumn("rows", lit(1))
    ranked = with_cumulative_counts(items_with_counts, ["member"], ["holders", "item"])

    suffix_length = col("size") - col("rows_through") + 1
    size = col("size")
    in_probe_prefix = suffix_length / size >= threshold
    in_index_prefix = suffix_length / (2 * size - suffix_length) >= threshold
    entries = ranked.where(in_probe_prefix).select(
        "item", "size", "member", in_index_prefix.alias("leads")
    )
    return bucket_pairs(materialize(entries), ["item"])


def _expand_representative_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand representative pairs into member pairs, and add the pairs with identical sets."""
    entry = struct("size", "member")
    for side in ("a", "b"):
        members = sets.select("representative", entry.alias(side))
        keyed = pairs.withColumn("representative", col(f"{side}.member")).drop(side)
        pairs = keyed.join(members, "representative").drop("representative")
    duplicates = sets.where(col("twins") > 1).select("representative", "size", "member")
    identical = bucket_pairs(duplicates, ["representative"]).withColumn(
        "shared", col("a.size")
    )
    return pairs.unionByName(identical)
