"""Per-file schema validation using Parquet footers.

Spark infers the schema from a single file and reads columns missing from other files as nulls.
"""

import json
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

FILES_PER_TASK = 500


def find_schema_mismatches(
    spark: SparkSession,
    files: Sequence[str],
    expected_schema: StructType,
    allow_others: bool = False,
) -> list[str]:
    """Return a message for each missing column, type mismatch or extra column in `files`.

    Extra columns are ignored if `allow_others` is set.
    """
    expected_types = _column_types(expected_schema)
    mismatches = set()
    for actual_types in map(_column_types, _distinct_schemas(spark, files)):
        mismatches |= {
            f"lacks {name}" for name in expected_types.keys() - actual_types.keys()
        }
        mismatches |= {
            f"differs from its schema in {name} ({data_type})"
            for name, data_type in actual_types.items() - expected_types.items()
            if name in expected_types or not allow_others
        }
    return sorted(mismatches)


def _column_types(columns: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in columns}


def _distinct_schemas(spark: SparkSession, files: Sequence[str]) -> list[StructType]:
    if len(files) <= 1:
        return [spark.read.parquet(unquote(file)).schema for file in files]

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = [
                file.replace("s3a:", "s3:", 1) for file in batch["file"].to_pylist()
            ]
            batch_schemas = {
                from_arrow_schema(pq.read_schema(uri), True).json() for uri in uris
            }
            yield pa.record_batch({"schema": list(batch_schemas)})

    files_df = spark.createDataFrame(pa.table({"file": files}))
    repartitioned_df = files_df.repartition(1 + len(files) // FILES_PER_TASK)
    schemas = (
        repartitioned_df.mapInArrow(read_footers, "schema string").distinct().collect()
    )
    return [StructType.fromJson(json.loads(schema_json)) for (schema_json,) in schemas]
