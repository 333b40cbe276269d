"""Size-bounded corpus sharding with extendible hashing (Fagin et al., 1979).

A bucket holds the documents that share a hash prefix, and splits on the next bit only if it exceeds
the size limit. As the corpus grows, a document therefore moves only when its shard splits.

Hashes and buckets are encoded as integers whose highest set bit is a sentinel marking the start.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from swapflow.llm.documents import document_key, text, workspace
from swapflow.operators.lookup import Dimension
from swapflow.operators.ordered import SUM, KeyedOrdering
from swapflow.storage.scratch import materialize

HASH_BITS = 62
ID_BYTES = 8
# The hash directory starts SPARE_BITS deeper than a uniform split needs and grows by BITS_PER_LEVEL.
SPARE_BITS = 3
BITS_PER_LEVEL = 12


def document_bytes() -> Column:
    """Return a document's size for sharding: the bytes of its UTF-8 text plus its id."""
    return octet_length(text()).cast("bigint") + ID_BYTES


def with_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each row a `shard` of at most `max_bytes`, named `h` plus its binary hash prefix.

    Duplicate rows share a hash and cannot be split by prefix. If they exceed the limit, they
    overflow into several shards with a `-<page>` suffix. A single oversized row gets its own shard.
    Texts are only shuffled for those overflow rows. A null text is treated as empty and a null id
    is hashed like any other. An existing `shard` column is replaced and other columns are
    preserved. Empty input produces no shards.
    """
    doc_hash = (
        shiftrightunsigned(xxhash64(document_key()), 64 - HASH_BITS) + 2**HASH_BITS
    )
    entries = docs.drop("shard").select(
        doc_hash.alias("hash"),
        document_bytes().alias("bytes"),
        struct("*").alias("row"),
    )
    with workspace(docs.sparkSession) as run_persistent:
        levels = _build_hash_directory(materialize(entries.drop("row")), max_bytes)
        bucketed = run_persistent(_lookup_buckets, entries, levels)
        is_oversized = col("bucket.bytes") > max_bytes
        all_fit = all(slots.where(is_oversized).isEmpty() for slots in levels.values())

    shard_name = overlay(F.bin("bucket.bits"), lit("h"), 1)
    within_limit = bucketed.where(~is_oversized).select(
        "row.*", shard_name.alias("shard")
    )
    if all_fit:
        return within_limit
    page = (col("copies_through") - 1) / greatest(
        floor(max_bytes / col("bytes")), lit(1)
    )
    overflow_shard = concat_ws("-", shard_name, floor(page)).alias("shard")
    return within_limit.union(
        _number_copies(bucketed.where(is_oversized)).select("row.*", overflow_shard)
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write each shard as one Parquet file under the new directory `path`, and read them back."""
    sharded = with_shards(docs, max_bytes)
    sorted_docs = sharded.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_docs.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _slot(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth).alias("slot")


def _build_hash_directory(entries: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build tables mapping each occupied `slot` to its `bucket`, keyed by depth in bits.

    Slots that are still too large are deferred to the next level. A flat directory at the maximum
    bucket depth would double in size with every split of a single skewed bucket.
    """
    (total_bytes,) = entries.agg(F.sum("bytes")).first()
    uniform_depth = math.ceil(math.log2(max(1, (total_bytes or 0) / max_bytes)))
    levels = {}
    min_depth = 0
    depth = min(uniform_depth + SPARE_BITS, HASH_BITS)
    while True:
        levels[depth] = materialize(
            _assign_slot_buckets(entries, min_depth, depth, max_bytes)
        )
        assigned_slots = Dimension(levels[depth].select("slot"), "slot")
        entries = assigned_slots.attach_to(
            entries.select("hash", "bytes", _slot(depth)), "left_anti"
        )
        entries = materialize(entries)
        if entries.isEmpty():
            return levels
        min_depth = depth + 1
        depth = min(depth + BITS_PER_LEVEL, HASH_BITS)


def _assign_slot_buckets(
    entries: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the shallowest bucket from `min_depth` that fits or has a single hash."""
    agg_funcs = {"bytes": F.sum, "low": F.min, "high": F.max}
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    hash_bounds = {"low": col("hash"), "high": col("hash")}
    prefixes = array(
        *[shiftright("slot", shift) for shift in range(depth - min_depth + 1)]
    )
    ancestors = (
        entries.withColumns(hash_bounds)
        .groupBy(_slot(depth))
        .agg(*aggregates)
        .withColumn("bits", explode(prefixes))
    )
    stop_splitting = (col("bytes") <= max_bytes) | (col("low") == col("high"))
    return (
        ancestors.select("slot", "bits")
        .join(ancestors.groupBy("bits").agg(*aggregates).where(stop_splitting), "bits")
        .groupBy("slot")
        .agg(F.min(struct("bits", "bytes")).alias("bucket"))
    )


def _lookup_buckets(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    entries = entries.withColumn("bucket", lit(None))
    for depth, slots in levels.items():
        bucket_lookup = Dimension(slots.withColumnRenamed("bucket", "found"), "slot")
        entries = bucket_lookup.attach_to(entries.withColumn("slot", _slot(depth)))
        entries = entries.withColumn("bucket", coalesce("bucket", "found")).drop(
            "found"
        )
    return entries


def _number_copies(duplicates: DataFrame) -> DataFrame:
    """Add `copies_through`, a row number per hash, without shuffling a hash's rows to one task."""
    helper_columns = {"tag": monotonically_increasing_id(), "copies": lit(1)}
    ordering = KeyedOrdering(["hash"], ["tag"])
    return ordering.with_running(
        ordering.in_ranges(materialize(duplicates.withColumns(helper_columns))),
        SUM,
        "copies",
    )
