"""Partitioned Parquet tables with idempotent write operations.

Plain Parquet has no transactions, so writes are designed to be safe to retry after a failure.
Concurrent writers to the same table are not supported.
"""

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trunc
from pyspark.sql.types import StructType

from swapflow.functions.times import date_of
from swapflow.storage import files
from swapflow.storage.scratch import materialize, scratch_scope

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
_DATA_FILES = "[!._]*"


def _append(writer: DataFrameWriter, path: str) -> None:
    # Use a random attempt ID. With the default, the commit would also publish uncommitted files
    # left by a killed write, duplicating their rows.
    writer.option(_ATTEMPT_SETTING, 1 + secrets.randbits(30)).mode("append").parquet(
        path
    )


def _file_summary(spark: SparkSession, folder: str) -> tuple[int, int]:
    sizes = files.matching(spark, folder, _DATA_FILES).values()
    return len(sizes), sum(sizes)


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).limit(0).to(schema)


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path`, partitioned by the `partition` column.

    Files are sorted by `sort_by` so that filters on those columns skip row groups. Rows are
    rebalanced before writing, which produces one file for a small partition and splits a large one
    across tasks. Pass `grouped=True` to skip that shuffle if each task already holds few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table path exists, which is true as soon as a write has started."""
        return files.exists(self.spark, self.path)

    def has_completed_append(self) -> bool:
        """Return whether a completed `append` has left a `_SUCCESS` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist.

        Unlike a filter, passing `partitions` also avoids listing files in other partitions.
        """
        folders = [self.path]
        if partitions is not None:
            folders = [self._folder(value) for value in partitions]
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        if not existing_folders:
            return _empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_folders).to(self.schema)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct partition values in `df`."""
        return sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        )

    def stored_partitions(self) -> list[str]:
        """Return the existing partition values as strings parsed from folder names."""
        folders = files.matching(self.spark, self.path, f"{self.partition}=*")
        return sorted(name.partition("=")[2] for name in folders)

    def file_summary(self, partition: object) -> tuple[int, int]:
        """Return a partition's data file count and total size in bytes."""
        return _file_summary(self.spark, self._folder(partition))

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append `df`. For idempotency, the caller must exclude rows that are already stored."""
        _append(self._writer(df, grouped), self.path)

    def append_batch(
        self, df: DataFrame, batch_id: int, partitions: Iterable, grouped: bool = False
    ) -> None:
        """Append a micro-batch tagged with `batch_id`. All its rows must fall within `partitions`.

        On retry, only rows not written by earlier attempts are appended.
        """
        df = df.withColumn("batch_id", lit(batch_id)).to(self.schema)
        existing_df = self.read(partitions).where(col("batch_id") == batch_id)
        if existing_df.isEmpty():
            self.append(df, grouped)
        else:
            self.append(df.exceptAll(existing_df))

    def replace_partitions(
        self, df: DataFrame, grouped: bool = False, including: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in `df` using dynamic partition overwrite.

        Old files are replaced only after the new ones are complete, so `df` may read this table.
        Partitions listed in `including` are truncated if `df` has no rows for them.
        """

        def list_data_files(value: object) -> dict[str, int]:
            return files.matching(self.spark, self._folder(value), _DATA_FILES)

        files_before_write = {value: list_data_files(value) for value in including}
        writer = self._writer(df, grouped).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        # File names are unique per write, so unchanged names mean the partition received no rows.
        for value, old_files in files_before_write.items():
            if old_files and list_data_files(value) == old_files:
                empty_df = _empty_dataframe(self.spark, self.schema).drop(
                    self.partition
                )
                empty_df.write.mode("overwrite").parquet(self._folder(value))

    def compact(self, partition: object) -> None:
        """Compact a partition's small files into a few large, sorted files."""
        if self.exists():
            self.replace_partitions(self.read([partition]))

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _writer(self, df: DataFrame, grouped: bool) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if not grouped:
            df = df.hint("rebalance", self.partition)
        sorted_df = df.sortWithinPartitions(self.partition, *self.sort_by)
        return sorted_df.write.partitionBy(self.partition)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with one row per `key`, partitioned by the week in which the key first appeared.

    The week is derived from the `time` column on insert and never changes. Most coins and pools
    are short-lived, so updates are concentrated in recent partitions and older ones are rarely
    rewritten.
    """

    key: str
    time: str

    def placed(self, df: DataFrame) -> DataFrame:
        """Return `df` with its partition column, deriving missing values from the `time` column."""
        week = trunc(date_of(self.time), "week")
        if self.partition in df.columns:
            week = coalesce(self.partition, week)
        return df.withColumn(self.partition, week).select(*self.schema.names)

    @scratch_scope()
    def upsert(
        self,
        updates_df: DataFrame,
        aggregates: Sequence[Column],
        before_write: Callable[[DataFrame], None] = lambda changed_df: None,
    ) -> None:
        """Upsert `updates_df`, which must have one row per key.

        `aggregates` merge each update with the existing row for its key, if any. Only existing rows
        with matching keys are shuffled, and only new or changed rows trigger a write.
        `before_write` receives those rows first, so a crash cannot leave a change unreported.
        """
        if not self.exists():
            before_write(changed_df := updates_df.groupBy(self.key).agg(*aggregates))
            self.replace_partitions(self.placed(changed_df))
            return
        updates_df = materialize(updates_df)
        values = struct(*[name for name in self.schema.names if name != self.partition])
        merged_df = (
            self.read()
            .join(updates_df, self.key, "left_semi")
            .withColumn("stored", values)
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(self.key)
            .agg(
                *aggregates,
                *[F.max(name).alias(name) for name in (self.partition, "stored")],
            )
        )
        before_write(
            changed_df := materialize(
                merged_df.where(~values.eqNullSafe(col("stored")))
            )
        )
        self.replace_rows(changed_df)

    def replace_rows(self, df: DataFrame) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions.

        Rows with existing keys must include their current partition value.
        """
        df = self.placed(df)
        if affected_partitions := self.partitions_of(df):
            unchanged_df = self.read(affected_partitions).join(
                df, self.key, "left_anti"
            )
            self.replace_partitions(unchanged_df.unionByName(df))


@dataclass(frozen=True)
class Backlog:
    """A durable buffer of rows awaiting processing by a later step.

    Pending rows are stored in the highest-numbered version folder. Clearing is atomic because it
    only creates the next folder. Older versions are never read again and need external cleanup.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the currently pending rows."""
        if not self.file_summary()[0]:
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder())

    def stream(self) -> DataFrame:
        """Stream rows as they are added, until the backlog is cleared."""
        files.make_folder(self.spark, self._folder())
        return self.spark.readStream.schema(self.schema).parquet(self._folder())

    def is_complete(self) -> bool:
        """Return whether a write has completed since the backlog was last cleared."""
        return files.exists(self.spark, f"{self._folder()}/_SUCCESS")

    def is_empty(self) -> bool:
        """Return whether the backlog has no pending rows."""
        return self.read().isEmpty()

    def file_summary(self) -> tuple[int, int]:
        """Return the data file count and total size in bytes."""
        return _file_summary(self.spark, self._folder())

    def add(self, df: DataFrame) -> None:
        """Append `df`, rebalancing it to minimize the number of files."""
        _append(df.to(self.schema).hint("rebalance").write, self._folder())

    def begin(self, df: DataFrame) -> Callable[[], object]:
        """Replace the contents with `df` as a new version. Return a callback that deletes it."""
        folder = self._folder(ahead=1)
        df.to(self.schema).write.parquet(folder)
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
        return partial(file_system.delete, hadoop_path, True)

    def clear(self) -> None:
        """Discard any pending rows by starting a new, empty version."""
        if self.file_summary()[0]:
            files.make_folder(self.spark, self._folder(ahead=1))

    def _folder(self, ahead: int = 0) -> str:
        versions = map(int, files.matching(self.spark, self.path, "[0-9]*"))
        return f"{self.path}/{max(versions, default=0) + ahead}"


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table, for updates too frequent to rewrite partitions each time.

    Updates are appended to `changes` and periodically merged into the base table, `settled`. The
    `combined` aggregates must be insensitive to row order and duplicates.
    """

    settled: KeyedTable
    changes: Backlog
    combined: Sequence[Column]

    def read(self) -> DataFrame:
        """Return the current row for each key. Only keys with pending changes are aggregated."""
        key = self.settled.key
        changes_df = self.changes.read()
        base_df = self.settled.read().select(*changes_df.columns)
        merged_df = self.reduced(
            base_df.join(changes_df, key, "left_semi").unionByName(changes_df)
        )
        return (
            base_df.join(changes_df, key, "left_anti")
            .unionByName(merged_df)
            .select(*changes_df.columns)
        )

    def reduced(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key."""
        return df.groupBy(self.settled.key).agg(*self.combined)

    def settle(self) -> None:
        """Upsert pending changes into the base table, then clear them."""
        self.settled.upsert(self.reduced(self.changes.read()), self.combined)
        self.changes.clear()
