"""Detect data skew: hot keys with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from swapflow.operators.lookup import Dimension

# Bounds on the skew threshold: never split a group up to the first, always split above the second.
SMALL_GROUP_ROWS = 20_000
LARGE_GROUP_ROWS = 1_000_000

_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """The `hashes` of the hot values of `keys`. A key with a colliding hash also counts as hot."""

    keys: Sequence[str]
    hashes: Dimension

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._joined(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        return self.hashes.attach_to(hashed, how).drop(_KEY_HASH)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys whose row count exceeds the skew threshold, or None if there are none.

    The threshold is half the average rows per core, clamped between `SMALL_GROUP_ROWS` and
    `LARGE_GROUP_ROWS`. Only the key columns are read, and only their hashes are shuffled.
    """
    counts = df.groupBy(xxhash64(*keys).alias(_KEY_HASH)).count()
    max_count, total_rows = counts.agg(F.max("count"), F.sum("count")).first()
    rows_per_core = (total_rows or 0) / df.sparkSession.sparkContext.defaultParallelism
    limit = max(SMALL_GROUP_ROWS, min(rows_per_core / 2, LARGE_GROUP_ROWS))
    if (max_count or 0) <= limit:
        return None
    return HotKeys(
        keys, Dimension(counts.where(col("count") > limit).drop("count"), _KEY_HASH)
    )
