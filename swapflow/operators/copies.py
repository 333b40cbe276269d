"""Row deduplication for wide tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Drop duplicate rows. Equivalent to `df.distinct()`, but much faster for wide rows.

    The columns are packed into one struct, which Spark hashes and compares as a single block of
    bytes. If `df` is already partitioned, pass its `partition_cols` to avoid a shuffle; these
    columns come last in the result.
    """
    value_cols = [name for name in df.columns if name not in partition_cols]
    packed_df = df.select(struct(*value_cols).alias("packed"), *partition_cols)
    return packed_df.distinct().select("packed.*", *partition_cols)


def deduplicate_by_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Drop duplicate rows like `df.distinct()`, using a sort with `keys` as the leading columns.

    If `df` is partitioned by one of the keys, a sort-merge join on `keys` reuses the sort. Each
    task then buffers its rows only once, with no second copy in a hash table.
    """
    value_cols = [name for name in df.columns if name not in keys]
    row_number = F.row_number().over(
        Window.partitionBy(*keys, *value_cols).orderBy(lit(0))
    )
    return df.withColumn("_copy", row_number).where(col("_copy") == 1).drop("_copy")
