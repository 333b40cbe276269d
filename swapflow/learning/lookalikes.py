"""Cluster noisy profiles by similarity, without a predefined number of clusters.

Each row has a `member`, a numeric array `profile`, and `noise`, the measurement variance of each
element. Locality-sensitive hashing (LSH) with random projections generates candidate pairs (Datar,
Immorlica, Indyk and Mirrokni, 2004), a chi-squared test verifies them, and the connected components
of the verified pairs form the clusters.
"""

import json
import math
import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    explode,
    floor,
    from_json,
    lit,
    percentile_approx,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from swapflow.functions.columns import ColumnOrName
from swapflow.operators.graph import connected_components
from swapflow.operators.lookup import Dimension
from swapflow.operators.pairs import bucket_pairs
from swapflow.storage.scratch import materialize

# Two measurements of the same profile, at their typical distance, share a bucket 99% of the time.
NUM_HASH_TABLES = 24
NUM_PROJECTIONS = 8
CELL_WIDTH_IN_DISTANCES = 4

# In standard deviations of the chi-squared distribution.
LINK_TOLERANCE = 3
TYPICAL_TOLERANCE = 6


def with_typicality(profiles: DataFrame, dimensions: int) -> DataFrame:
    """Add `is_typical`: whether noise can explain the profile's distance from the median."""
    medians = [
        percentile_approx(col("profile")[index], 0.5) for index in range(dimensions)
    ]
    median_profile = lit([median or 0.0 for median in profiles.agg(*medians).first()])
    is_typical = _within_noise(
        "profile", median_profile, col("noise"), TYPICAL_TOLERANCE
    )
    return profiles.withColumn("is_typical", is_typical)


def cluster_similar_profiles(
    profiles: DataFrame, dimensions: int, seed: int = 1
) -> DataFrame:
    """Return each `member` similar to another, with its cluster's smallest member as `group`.

    Members are first compared with their bucket's pivot, its lowest-noise member. Those that match
    are linked through the pivot and not compared with each other, so the cost stays linear for very
    large clusters.
    """
    points = materialize(profiles.select("noise", "member", "profile"))
    (max_noise,) = points.agg(F.max("noise")).first()
    cell_width = CELL_WIDTH_IN_DISTANCES * math.sqrt(2 * dimensions * (max_noise or 1))
    buckets = explode(_lsh_buckets(dimensions, cell_width, seed)).alias("bucket")
    entries = materialize(points.select(buckets, struct("*").alias("point")))

    pivots = Dimension(
        entries.groupBy("bucket").agg(F.min("point").alias("pivot")), "bucket"
    )
    compared = pivots.attach_to(entries).withColumn(
        "settled", _is_similar("point", "pivot")
    )
    # Members that don't match the pivot sort first, so they lead all pairs with members that do.
    candidate_pairs = bucket_pairs(
        compared.select("bucket", "settled", "point", (~col("settled")).alias("leads")),
        ["bucket"],
    )
    edges = (
        compared.where("settled")
        .select("point.member", "pivot.member")
        .union(
            candidate_pairs.where(_is_similar("a.point", "b.point")).select(
                "a.point.member", "b.point.member"
            )
        )
    )
    return (
        connected_components(edges.toDF("a", "b")).drop("size").toDF("member", "group")
    )


def _lsh_buckets(dimensions: int, cell_width: float, seed: int) -> Column:
    """Return one bucket per hash table by hashing the profile's quantized random projections."""
    rng = np.random.default_rng(seed)

    def sample_projection() -> dict:
        direction = rng.normal(size=dimensions) / cell_width
        return {"direction": direction.tolist(), "offset": rng.random()}

    def cell_index(projection: Column) -> Column:
        products = zip_with("profile", projection["direction"], operator.mul)
        return floor(aggregate(products, projection["offset"], operator.add))

    tables_json = json.dumps(
        [
            [sample_projection() for _ in range(NUM_PROJECTIONS)]
            for _ in range(NUM_HASH_TABLES)
        ]
    )
    schema = "array<array<struct<direction array<double>, offset double>>>"
    tables = from_json(lit(tables_json), schema)
    return transform(
        tables, lambda table, index: xxhash64(index, transform(table, cell_index))
    )


def _is_similar(a: str, b: str) -> Column:
    noise = col(f"{a}.noise") + col(f"{b}.noise")
    return _within_noise(f"{a}.profile", f"{b}.profile", noise, LINK_TOLERANCE)


def _within_noise(
    a: ColumnOrName, b: ColumnOrName, noise: Column, tolerance: float
) -> Column:
    squared_diffs = zip_with(a, b, lambda left, right: (left - right) * (left - right))
    degrees_of_freedom = array_size(a)
    critical_value = degrees_of_freedom + tolerance * sqrt(2 * degrees_of_freedom)
    return aggregate(squared_diffs, lit(0.0), operator.add) <= noise * critical_value
