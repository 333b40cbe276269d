"""Duplicate key detection for skewed data, where most keys are unique and a few are hot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, xxhash64

from swapflow.operators.lookup import Dimension

HOT_KEY_ROWS = 20_000
SAMPLE_EVERY = 200


def rows_with_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate `key`, adding its exact `count`. Input rows must be distinct.

    Regular keys are counted with a window in a single shuffle. Hot keys are aggregated separately
    and joined back. They are detected by sampling, which does not affect the result.
    """
    sample_counts = (
        df.where(xxhash64(*df.columns) % SAMPLE_EVERY == 0).groupBy(key).count()
    )
    hot_keys = Dimension(
        sample_counts.where(col("count") * SAMPLE_EVERY > HOT_KEY_ROWS).select(key), key
    )
    key_count = count("*").over(Window.partitionBy(key))
    with_counts = hot_keys.attach_to(df, "left_anti").withColumn("count", key_count)
    if not hot_keys.rows.isEmpty():
        hot_rows = hot_keys.attach_to(df, "left_semi")
        with_counts = with_counts.unionByName(
            Dimension(hot_rows.groupBy(key).count(), key).attach_to(hot_rows)
        )
    return with_counts.where("count > 1")
