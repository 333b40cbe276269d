"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is materialized to shared storage, which truncates the lineage and limits recomputation
after an executor loss to one pass. Neighbours are always aggregated, never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from swapflow.operators.lookup import Dimension
from swapflow.storage.scratch import materialize

LINKS_PER_SHARD = 100_000
STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected edges (`a`, `b`).

    Returns each `vertex` that is connected to another, with its `component` ID and the component's
    `size`. The ID is the smallest vertex in the component.
    """
    members = materialize(_find_component_leaders(edges))
    components = members.groupBy("leader").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return Dimension(components, "leader").attach_to(members).drop("leader")


def _find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each `vertex` to a `leader` shared by all vertices in its component.

    Each pass rehashes the vertices and merges each into the lowest-hash vertex within two hops. A
    star contracts in one pass, and any graph shrinks by a constant fraction, so even long chains
    need only O(log n) passes (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    leader_maps: list[DataFrame] = []
    active_edges = materialize(_normalize_edges(edges))
    while not active_edges.isEmpty():
        leaders = materialize(_select_leaders(active_edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        for endpoint in ("a", "b"):
            joined_df = active_edges.join(
                leaders.withColumnRenamed("vertex", endpoint), endpoint
            )
            active_edges = joined_df.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        active_edges = materialize(_normalize_edges(active_edges))

    result = leader_maps.pop() if leader_maps else active_edges.toDF("vertex", "leader")
    for leaders in reversed(leader_maps):
        resolved_df = leaders.join(result.toDF("leader", "final"), "leader", "left")
        result = resolved_df.select(
            "vertex", coalesce("final", "leader").alias("leader")
        )
    return result


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def min_by_hash(vertex_col: str) -> Column:
        return min_by(vertex_col, xxhash64(lit(seed), vertex_col)).alias("leader")

    endpoints = explode(array("a", "b"))
    candidates = edges.withColumn("via", endpoints).withColumn("candidate", endpoints)
    one_hop = candidates.groupBy("via").agg(min_by_hash("candidate"))
    neighbours = edges.toDF("vertex", "via").unionByName(edges.toDF("via", "vertex"))
    return (
        Dimension(one_hop, "via")
        .attach_to(neighbours)
        .groupBy("vertex")
        .agg(min_by_hash("leader"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a PageRank `score` per `vertex` from weighted edges (`source`, `target`, `weight`).

    Scores sum to 1 and each has a relative error of at most `tolerance`. The random walk always
    teleports from a dangling vertex. Each step computes `rank = inflow + teleport`, whose fixed
    point is proportional to the score for any `teleport`. The convergence check uses the fact that
    each rank's relative error is bounded by the largest change in a step divided by `teleport`.
    """
    sharded_edges = materialize(_shard_edges(edges, damping))
    ranks = sharded_edges.where(col("shards").isNotNull()).select(
        col("target").alias("vertex"), "shards", lit(1.0).alias("rank")
    )
    teleport = 1 - damping
    while True:
        for _ in range(STEPS_PER_PASS):
            ranks = _page_rank_step(ranks, sharded_edges, teleport)
        ranks = materialize(ranks)
        teleport_mass = when(col("shards") == 0, 1.0).otherwise(1 - damping) * col(
            "rank"
        )
        max_delta, total_rank, next_teleport = ranks.agg(
            F.max(F.abs(col("rank") - col("previous"))),
            F.sum("rank"),
            avg(teleport_mass),
        ).first()
        # Normalizing by the total rank can double the error, so use less than half the tolerance.
        if max_delta is None or max_delta <= 0.45 * tolerance * teleport:
            return ranks.select(
                "vertex", (col("rank") / lit(total_rank)).alias("score")
            )
        teleport = next_teleport


def _shard_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Assign each edge a shard key (`outlet`) and the `share` of its source's rank to propagate.

    Edges of high-degree vertices are split across shards. Each vertex also gets a zero-share
    self-loop that stores its number of `shards` and retains the vertex without a second join.
    """
    endpoints = edges.select(col("source").alias("vertex"), "weight").unionByName(
        edges.select(col("target").alias("vertex")), allowMissingColumns=True
    )
    vertices = materialize(
        endpoints.groupBy("vertex").agg(
            F.sum("weight").alias("weight_out"),
            ceil(count("weight") / LINKS_PER_SHARD).alias("shards"),
        )
    )
    out_edges = edges.join(vertices, col("source") == col("vertex")).select(
        _shard_key(pmod(xxhash64("target"), "shards")),
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
    )
    self_loops = vertices.select(
        _shard_key(lit(0)),
        col("vertex").alias("target"),
        lit(0.0).alias("share"),
        "shards",
    )
    return out_edges.unionByName(self_loops, allowMissingColumns=True)


def _shard_key(shard_id: Column) -> Column:
    return struct("vertex", shard_id.cast("bigint").alias("shard")).alias("outlet")


def _page_rank_step(
    ranks: DataFrame, sharded_edges: DataFrame, teleport: float
) -> DataFrame:
    shard_ids = sequence(lit(0), greatest(col("shards") - 1, lit(0)))
    return (
        ranks.withColumn("shard", explode(shard_ids))
        .select(_shard_key(col("shard")), "rank")
        .join(sharded_edges, "outlet")
        .groupBy(col("target").alias("vertex"))
        .agg(
            F.max("shards").alias("shards"),
            (F.sum(col("rank") * col("share")) + teleport).alias("rank"),
            F.max(when(col("shards").isNotNull(), col("rank"))).alias("previous"),
        )
    )
