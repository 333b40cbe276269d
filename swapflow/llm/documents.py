"""Column expressions and helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from swapflow.functions.columns import temp_column_name
from swapflow.operators.lookup import Dimension
from swapflow.session import temporary_settings
from swapflow.storage.scratch import scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPARK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since several copies of each are held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the `<table>.parquet` file or folder under `source`."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def text() -> Column:
    """Return the `text` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(column: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in a text column."""
    return regexp_count(column, lit(pattern)).cast("bigint")


def document_key() -> Column:
    """Return the `doc` struct, a non-null join key that identifies and orders documents."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text()).alias("text_hash")).alias("doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Compute the struct `fields` once per row, and add its fields as columns."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, fields)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def with_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per `doc`."""
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *results.drop("doc").columns
    )
    return (
        Dimension(results.withColumnRenamed("doc", join_key), join_key)
        .attach_to(keyed_docs)
        .drop(join_key)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable]:
    """Open a scope that deletes its scratch tables on exit and its shuffle files after each job.

    Yields a callable, `run_in_outer_scope(function, *args)`, whose writes outlive the scope.
    """
    outer_context = copy_context()
    with temporary_settings(spark, _SPARK_SETTINGS), scratch_scope():
        yield outer_context.run
