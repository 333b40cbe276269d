"""Clustering of exact and near-duplicate documents.

Identical texts are deduplicated first. The rest are bucketed by Order MinHash signature and aligned
with their bucket's pivot (its most representative member), which resolves a group of any size in
linear time. A bucket that still spans several clusters, e.g. because its texts share only a
passage, may contain further matches. These are found exactly by prefix filtering: near-duplicates
must share one of their rarest shingles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from swapflow.functions.columns import temp_column_name
from swapflow.llm.arrays import iter_blocks
from swapflow.llm.documents import document_key, text, with_results, workspace
from swapflow.llm.order_minhash import OrderMinHash, hash_shingle_occurrences
from swapflow.llm.shared_keys import rows_with_shared_key
from swapflow.llm.tiles import tiled_join
from swapflow.operators.graph import connected_components
from swapflow.operators.lookup import Dimension
from swapflow.storage.scratch import materialize

# Approximate bucket members compared in the first round, and the growth factor for later rounds.
WAVE_GROWTH = 128
_BITMAP_WORDS = 16
_EPSILON = 1e-9


def with_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add the cluster columns `class_id`, `class_size` and `is_first` to every row.

    A cluster is a connected component of near-duplicate documents. `class_id` is the `doc_id` of
    its first document (the lowest ID), and `class_size` is its row count, including duplicate rows.
    Texts shorter than one shingle match only if their words are identical. Texts with no words,
    including nulls, form one cluster. A null ID sorts first, and ties are broken by a hash of the
    text. Other columns are preserved unless an added column has the same name, and empty input
    produces empty output.
    """
    clustered, cluster_col = _assign_clusters(docs, method)
    cluster_info = col(cluster_col)
    return clustered.withColumns(
        {
            "class_id": coalesce(cluster_info["first"], document_key())["doc_id"],
            "class_size": coalesce(cluster_info["size"], lit(1)),
            "is_first": coalesce(cluster_info["is_first"], lit(True)),
        }
    ).drop(cluster_col)


def without_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate `docs` to one row per cluster, keeping the first document and all its columns."""
    clustered, cluster_col = _assign_clusters(docs, method)
    singletons = clustered.where(col(cluster_col).isNull())
    representatives = clustered.where(col(cluster_col)["is_first"]).dropDuplicates(
        [cluster_col]
    )
    return singletons.union(representatives).drop(cluster_col)


def _assign_clusters(docs: DataFrame, method: OrderMinHash) -> tuple[DataFrame, str]:
    """Return `docs` with a cluster struct column (null for singletons), and that column's name."""
    keyed_docs = docs.select(document_key(), text().alias("text"))
    cluster_col = temp_column_name()
    schema = f"doc {keyed_docs.dtypes[0][1]}, digest binary, size bigint, buckets array<bigint>"
    with workspace(docs.sparkSession) as retain_output:
        sketches = materialize(
            keyed_docs.mapInArrow(partial(_compute_sketches, method), schema)
        )
        distinct_texts = materialize(
            sketches.groupBy("digest", "size", "buckets")
            .agg(F.min("doc").alias("doc"), count("*").alias("rows"))
            .withColumn("id", monotonically_increasing_id())
        )
        assignments = _cluster_distinct_texts(distinct_texts, keyed_docs, method)
        clustered_texts = materialize(
            distinct_texts.select("id", "digest", "doc", "rows")
            .join(assignments, "id", "left")
            .where(col("class").isNotNull() | (col("rows") > 1))
            .withColumn("class", coalesce("class", "id"))
        )
        cluster_stats = clustered_texts.groupBy("class").agg(
            F.min("doc").alias("first"), F.sum("rows").alias("size")
        )
        clusters = Dimension(cluster_stats.where("size > 1"), "class").attach_to(
            clustered_texts, "inner"
        )
        clusters_by_digest = Dimension(
            clusters.select("digest", "first", "size"), "digest"
        )
        members = clusters_by_digest.attach_to(
            sketches.select("doc", "digest"), "inner"
        )
        cluster_info = struct(
            "first", "size", (col("doc") == col("first")).alias("is_first")
        )
        results = members.select("doc", cluster_info.alias(cluster_col)).distinct()
        return retain_output(with_results, docs, results), cluster_col


def _cluster_distinct_texts(
    distinct_texts: DataFrame, keyed_docs: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the `id` and cluster (`class`) of each distinct text with a shared signature."""
    entries = distinct_texts.select("id", explode("buckets").alias("bucket"))
    candidates = materialize(
        rows_with_shared_key(entries, "bucket")
        .groupBy("id")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .join(distinct_texts.select("id", "doc", "size"), "id")
    )
    candidate_ids = Dimension(candidates.select("doc", "id"), "doc")
    text_lookup = Dimension(
        candidate_ids.attach_to(keyed_docs, "inner").select("id", "text").distinct(),
        "id",
    )

    entries = candidates.select(
        "id", "size", "company", explode("buckets").alias("bucket")
    )
    edges = _verify_pairs(_pivot_pairs(entries, method), text_lookup, method)
    clusters = _merge_clusters(candidates.select("id", col("id").alias("class")), edges)

    # Skip buckets with two members, since their only pair has already been checked.
    unresolved_entries = _mixed_bucket_entries(entries, clusters).where("members > 2")
    unresolved_texts = text_lookup.rows.join(
        unresolved_entries.select("id").distinct(), "id", "left_semi"
    )
    return _complete_clusters(clusters, unresolved_texts, text_lookup, method)


def _pivot_pairs(entries: DataFrame, method: OrderMinHash) -> DataFrame:
    """Pair each bucket member with the pivot, the member with the largest total bucket size."""
    member = struct("id", "size")
    pivot_priority = struct("company", xxhash64("bucket", "id"))
    pivot = max_by(member, pivot_priority).alias("b")
    pivots = Dimension(entries.groupBy("bucket").agg(pivot), "bucket")
    pairs = pivots.attach_to(entries.select("bucket", member.alias("a")), "inner")
    return pairs.where((col("a.id") != col("b.id")) & _can_match("size", method))


def _can_match(count_field: str, method: OrderMinHash) -> Column:
    """Check whether `a` and `b` meet the threshold if all shingles counted by `count_field` match."""
    max_overlap = least(f"a.{count_field}", f"b.{count_field}")
    return max_overlap >= method.threshold * greatest("a.size", "b.size") - _EPSILON


def _verify_pairs(
    pairs: DataFrame, text_lookup: Dimension, method: OrderMinHash
) -> DataFrame:
    """Return the IDs `a` and `b` of the pairs that alignment confirms as near-duplicates."""
    pair_ids = materialize(
        pairs.select(col("a.id").alias("a"), col("b.id").alias("b")).distinct()
    )
    text_pairs = pair_ids.repartition(
        2 * pair_ids.sparkSession.sparkContext.defaultParallelism, "a", "b"
    )
    for side, text_col in (("b", "other"), ("a", "text")):
        text_pairs = text_lookup.attach_to(
            text_pairs.withColumn("id", col(side)), "inner"
        )
        text_pairs = text_pairs.withColumnRenamed("text", text_col)
    return materialize(
        text_pairs.mapInArrow(
            partial(_verify_pair_batches, method), "a bigint, b bigint"
        )
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by `edges` and return the updated assignments."""
    components = connected_components(edges).select(
        col("vertex").alias("class"), "component"
    )
    with_components = Dimension(components, "class").attach_to(clusters)
    return materialize(
        with_components.select("id", coalesce("component", "class").alias("class"))
    )


def _mixed_bucket_entries(entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return entries of buckets that span several clusters, with `class`, `members` and `home`.

    `home` is the cluster of a member sampled deterministically by hash, so it is most likely the
    bucket's largest cluster.
    """
    clustered = entries.join(clusters, "id")
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            min_by("class", xxhash64("id", "bucket")).alias("home"),
            (F.min("class") != F.max("class")).alias("mixed"),
        )
        .where("mixed")
    )
    return Dimension(mixed_buckets.drop("mixed"), "bucket").attach_to(
        clustered, "inner"
    )


def _complete_clusters(
    clusters: DataFrame,
    unresolved_texts: DataFrame,
    text_lookup: Dimension,
    method: OrderMinHash,
) -> DataFrame:
    """Merge `clusters` using all remaining matches among `unresolved_texts`.

    Texts are bucketed by their rarest shingles. Members outside a bucket's `home` cluster are
    compared with the others in rounds of increasing size, so a text with many matches stops early.
    """
    schema = "id bigint, labels array<bigint>, bitmap array<bigint>"
    shingle_sets = materialize(
        unresolved_texts.mapInArrow(partial(_shingle_sets, method), schema)
    )
    entries = materialize(_rarest_shingles(shingle_sets, method))
    slot = pmod(xxhash64("bucket", "id"), "members")
    member = struct("id", "class", "size", "rest", "bitmap")
    hamming_distance = sum(
        bit_count(col("a.bitmap")[i].bitwiseXOR(col("b.bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    max_overlap = (col("a.size") + col("b.size") - hamming_distance) / 2
    is_candidate = (
        (col("a.class") != col("b.class"))
        & _can_match("rest", method)
        & (max_overlap >= method.threshold * greatest("a.size", "b.size") - _EPSILON)
    )

    slot_start, slot_end = 0, WAVE_GROWTH
    while True:
        mixed_entries = materialize(
            _mixed_bucket_entries(entries, clusters).join(
                shingle_sets.drop("labels"), "id"
            )
        )
        (max_bucket_size,) = mixed_entries.agg(zeroifnull(F.max("members"))).first()
        if max_bucket_size <= slot_start:
            return clusters
        probes = mixed_entries.where("class != home").select(
            "bucket", member.alias("a")
        )
        round_members = mixed_entries.where(
            (slot >= slot_start) & (slot < slot_end)
        ).select("bucket", member.alias("b"))
        edges = _verify_pairs(
            tiled_join(probes, round_members, "bucket", is_candidate),
            text_lookup,
            method,
        )
        if not edges.isEmpty():
            for side in ("a", "b"):
                edges = edges.join(clusters.toDF(side, "class"), side)
                edges = edges.drop(side).withColumnRenamed("class", side)
            clusters = _merge_clusters(clusters, edges)
        if max_bucket_size <= slot_end:
            return clusters
        entries = mixed_entries.select(*entries.columns)
        slot_start = slot_end
        slot_end = slot_end * WAVE_GROWTH


def _rarest_shingles(shingle_sets: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return as `bucket` each shingle that could be the rarest shared with a near-duplicate.

    `rest` counts the text's shared shingles from that one onward, in rarest-first order.
    """
    entries = shingle_sets.select(
        "id", size("labels").alias("size"), explode("labels").alias("bucket")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "bucket")
    return (
        rows_with_shared_key(entries, "bucket")
        .select(
            "bucket", "id", "size", row_number().over(frequency_window).alias("rest")
        )
        .where(col("rest") >= method.threshold * col("size") - _EPSILON)
    )


def _compute_sketches(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        doc_shingles = method.shingles(block["text"])
        yield pa.record_batch(
            {
                "doc": block["doc"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "size": [len(shingles) for shingles in doc_shingles],
                "buckets": [
                    method.sketch(shingles).view(np.int64) for shingles in doc_shingles
                ],
            }
        )


def _verify_pair_batches(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        pairs = zip(method.shingles(block["text"]), method.shingles(block["other"]))
        yield block.select(["a", "b"]).filter(
            [bool(method.are_near(a, b)) for a, b in pairs]
        )


def _shingle_sets(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle occurrence hashes (`labels`) and their `bitmap`.

    Each label flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    num_bits = 64 * _BITMAP_WORDS
    for block in iter_blocks(batches):
        label_sets = [
            hash_shingle_occurrences(shingles).view(np.int64)
            for shingles in method.shingles(block["text"])
        ]
        parities = [
            np.bincount(labels % num_bits, minlength=num_bits) % 2
            for labels in label_sets
        ]
        bitmaps = [np.packbits(parity).view(np.int64) for parity in parities]
        yield pa.record_batch(
            {"id": block["id"], "labels": label_sets, "bitmap": bitmaps}
        )
