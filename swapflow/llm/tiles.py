"""A salted equi-join that handles key skew on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from swapflow.operators.lookup import Dimension

TILE_ROWS = 2048


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Join on `key` and `condition`, returning struct `a` from `left` and struct `b` from `right`.

    Each key is salted into tiles of about `TILE_ROWS` by `TILE_ROWS` to spread it across tasks.
    """
    salt_counts = Dimension(
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(key)
        .agg(*[ceil(count(side) / TILE_ROWS).alias(f"{side}_strips") for side in "ab"])
        .where("a_strips > 0 AND b_strips > 0"),
        key,
    )

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return salt_counts.attach_to(df, "inner").select(
            key,
            this_side,
            pmod(xxhash64(this_side), f"{this_side}_strips").alias(
                f"{this_side}_strip"
            ),
            explode(sequence(lit(0), col(f"{other_side}_strips") - 1)).alias(
                f"{other_side}_strip"
            ),
        )

    join_keys = [key, "a_strip", "b_strip"]
    joined = salt_and_replicate(left, "a", "b").join(
        salt_and_replicate(right, "b", "a").hint("merge"), join_keys
    )
    return joined.where(condition).select("a", "b")
