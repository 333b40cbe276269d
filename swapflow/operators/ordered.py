"""Skew-aware window functions that avoid processing a hot key in a single task.

The input may have a `CHUNK` column, such as a time bucket, that is non-decreasing in sort order
within each key. The window then runs per chunk, and a second window over one or two rows per chunk
propagates results across chunk boundaries. Inputs without this column use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from swapflow.functions.columns import ColumnOrName
from swapflow.operators.copies import deduplicate
from swapflow.operators.skew import find_hot_keys
from swapflow.storage.scratch import materialize

CHUNK = "chunk"


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function to merge two partial results. Both ignore nulls."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)


@dataclass(frozen=True)
class KeyedOrdering:
    """A window definition partitioned by `keys`, which must be non-null, and sorted by `order`."""

    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    def over_distinct(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Deduplicate `df` and apply `transform`, which must process each key independently.

        Keys are counted first to detect skew. Regular keys are shuffled once for the deduplication
        and all subsequent windows and aggregations. Hot keys are range-partitioned.
        """
        hot_keys = find_hot_keys(df, self.keys)
        regular_df = df if hot_keys is None else hot_keys.other_rows(df)
        result = transform(deduplicate(regular_df.repartition(*self.keys), *self.keys))
        if hot_keys is None:
            return result
        chunked_df = self.in_ranges(deduplicate(hot_keys.rows_of(df)))
        return result.unionByName(transform(chunked_df).drop(CHUNK))

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` into chunks of similar size, regardless of skew, and add `CHUNK`.

        Range boundaries are sampled, so the result is materialized to ensure that downstream
        readers and retried tasks all see the same boundaries.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn(CHUNK, spark_partition_id()))

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of `columns` from the key's preceding row, or null if none."""
        lag_expr = lag(struct(*columns))
        window = self._in_chunk(df)
        if CHUNK not in df.columns:
            return df.withColumn("previous", lag_expr.over(window))

        flagged_df = df.withColumns(
            {
                "previous": lag_expr.over(window),
                "_closes": lead(CHUNK).over(window).isNull(),
            }
        ).withColumn("_opens", col("previous").isNull())
        boundary_window = Window.partitionBy(*self.keys).orderBy(CHUNK, desc("_opens"))
        first_rows = (
            flagged_df.where(col("_opens") | col("_closes"))
            .withColumn("previous", lag_expr.over(boundary_window))
            .where("_opens")
        )
        return (
            flagged_df.where(~col("_opens"))
            .unionByName(first_rows)
            .drop("_opens", "_closes")
        )

    def with_running(
        self, df: DataFrame, agg: MergeableAggregate, *columns: str
    ) -> DataFrame:
        """Add a running and an overall aggregate per key for each of `columns`.

        `<column>_through` covers rows up to and including the current row and its ties.
        `<column>_total` covers all rows for the key.
        """
        window = self._in_chunk(df)
        running_cols = {
            f"{name}_through": agg.aggregate(name).over(window) for name in columns
        }
        if CHUNK not in df.columns:
            return df.withColumns(running_cols | _totals(agg, columns, window))

        cross_chunk_window = Window.partitionBy(*self.keys).orderBy(CHUNK)
        prior_chunks = cross_chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_cols = {
            f"_{name}_through": agg.aggregate(name).over(prior_chunks)
            for name in columns
        }
        chunk_aggs = (
            df.groupBy(*self.keys, CHUNK)
            .agg(*[agg.aggregate(name).alias(name) for name in columns])
            .withColumns(prefix_cols | _totals(agg, columns, cross_chunk_window))
            .drop(*columns)
            # Otherwise Spark may reuse the partitioning by key and join a hot key in one task.
            .repartition(*self.keys, CHUNK)
        )
        merged_cols = {
            name: agg.combine(col(f"_{name}"), col(name)) for name in running_cols
        }
        joined_df = df.withColumns(running_cols).join(chunk_aggs, [*self.keys, CHUNK])
        return joined_df.withColumns(merged_cols).drop(*prefix_cols)

    def _in_chunk(self, df: DataFrame) -> WindowSpec:
        chunk_cols = [CHUNK] if CHUNK in df.columns else []
        return Window.partitionBy(*self.keys, *chunk_cols).orderBy(*self.order)


def _totals(
    agg: MergeableAggregate, columns: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{name}_total": agg.aggregate(name).over(unbounded_window) for name in columns
    }
