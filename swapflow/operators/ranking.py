"""Exact ranks and percentiles within groups of any size.

Spark's `rank` window and `percentile` aggregate both hold a whole group in one task. Here the
values are range-partitioned, and tasks exchange only one count per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from swapflow.functions.columns import ColumnOrName
from swapflow.operators.ordered import CHUNK, SUM, KeyedOrdering


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the per-key running sum (`rows_through`) and total (`rows_total`) of the `rows` column.

    `counts_df` should have one row per key and sort value, since ties stay in one range partition.
    """
    ordering = KeyedOrdering(keys, order_by)
    return ordering.with_running(ordering.in_ranges(counts_df), SUM, "rows").drop(CHUNK)


def build_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per key and distinct `value_col`, with cumulative counts and `agg_exprs`.

    To compute percentiles, group the result by `keys` and aggregate it with `percentile`.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("rows"), *agg_exprs)
    return with_cumulative_counts(counts_df, keys, [value_col])


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of `build_distribution`.

    The result is the smallest value with at least `percent`% of rows at or below it.
    """
    meets_threshold = col("rows_through") * 100 >= col("rows_total") * percent
    return F.min(when(meets_threshold, col(value_col)))
