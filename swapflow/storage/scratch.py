"""Intermediate results, written to the folder that `spark.checkpoint.dir` names.

A written table cuts the lineage, survives the loss of any executor, and gives the planner a true
size in place of an estimate.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swapflow.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class StagedData:
    """A DataFrame backed by the scratch files at `path`."""

    rows: DataFrame
    path: str


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(temp_folder := tempfile.mkdtemp(prefix="swapflow-"))
    file_system, hadoop_path = files.resolve_hadoop_path(spark, temp_folder)
    file_system.deleteOnExit(hadoop_path)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    path = f"{shared_folder(spark).rstrip('/')}/swapflow-{label}-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if scope := _scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


def stage(rows: DataFrame) -> StagedData:
    """Compute `rows` once and write them to a new scratch folder."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'scratch')}/rows"
    rows.write.parquet(path)
    return StagedData(spark.read.schema(rows.schema).parquet(path), path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch folder and return a DataFrame that reads them back."""
    return stage(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within this block or decorated function."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
