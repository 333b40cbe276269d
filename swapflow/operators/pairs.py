"""Shared operators for similarity joins.

These joins avoid generating all pairs in a raw group, such as all buyers of a coin. They first
deduplicate members with identical sets, then derive selective buckets and pair only within those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from swapflow.storage.scratch import materialize

TILE_ROWS = 256


def group_identical_sets(
    items: DataFrame, item_cols: Sequence[str], min_size: int = 1
) -> DataFrame:
    """Group members that have the same set of `item_cols` values. Input rows must be distinct.

    Returns one row per `member` with at least `min_size` items, with its set `size`, the group's
    `representative` and the group's member count (`twins`). Sets are compared by a 128-bit
    fingerprint computed with an XOR aggregate, so they are never collected.
    """
    hashes = [
        bit_xor(xxhash64(lit(half), *item_cols)).alias(half) for half in ("low", "high")
    ]
    fingerprints = materialize(
        items.groupBy("member")
        .agg(count("*").alias("size"), *hashes)
        .where(col("size") >= min_size)
    )
    fingerprint_cols = ["size", "low", "high"]
    groups = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("member").alias("representative"), count("*").alias("twins")
    )
    return fingerprints.join(materialize(groups), fingerprint_cols).drop("low", "high")


def bucket_pairs(entries: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Return all pairs `a` < `b` within each bucket, as structs of the remaining columns.

    If there is a `leads` column, only entries where it is true can appear as `a`. Large buckets are
    split into tiles of about `TILE_ROWS` by `TILE_ROWS` entries to spread the join across tasks.
    """
    is_leader = col("leads") if "leads" in entries.columns else lit(True)
    entry = struct(*entries.drop(*bucket, "leads").columns)
    bucket_sizes = (
        entries.groupBy(*bucket)
        .agg(count_if(is_leader).alias("leaders"), count("*").alias("entries"))
        .where("leaders > 0 AND entries > 1")
    )
    sized_df = entries.join(materialize(bucket_sizes), list(bucket))

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64(entry), ceil(col(count_col) / TILE_ROWS))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / TILE_ROWS) - 1))

    a = sized_df.where(is_leader).select(
        *bucket, assign_tile("leaders"), explode_tiles("entries"), entry
    )
    b = sized_df.select(
        *bucket, explode_tiles("leaders"), assign_tile("entries"), entry
    )
    join_keys = [*bucket, "row", "column"]
    pairs = a.toDF(*join_keys, "a").join(
        b.toDF(*join_keys, "b").hint("merge"), join_keys
    )
    return pairs.select("a", "b").where("a < b")


def shared_items(
    pairs: DataFrame, items: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Return one row per pair and item common to `a.member` and `b.member`.

    Only the smaller set is expanded, so its size bounds the cost of each pair.
    """
    a_is_smaller = col("a.size") <= col("b.size")
    smaller = when(a_is_smaller, col("a.member")).otherwise(col("b.member"))
    larger = when(a_is_smaller, col("b.member")).otherwise(col("a.member"))
    member_items = items.select("member", *item_cols)
    return (
        pairs.withColumn("member", smaller)
        .join(member_items, "member")
        .withColumn("member", larger)
        .join(member_items, ["member", *item_cols], "left_semi")
        .drop("member")
    )
