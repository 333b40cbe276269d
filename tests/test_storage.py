"""Tests for scratch directories and idempotent table writes."""

import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import concat, lit, raise_error, upper

from swapflow.functions.columns import max_row_aggregates
from swapflow.session import run_concurrently
from swapflow.sources.schemas import DATE, INT, TEXT, TIME, schema
from swapflow.storage import files
from swapflow.storage.scratch import scratch_scope, shared_folder, stage
from swapflow.storage.table import KeyedTable, Table
from tests.support.compare import data_files, values
from tests.support.rows import NOON, at, make_dataframe


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), schema(name=TEXT, part=INT), "part")


def make_name_part_df(spark, *rows: tuple):
    return make_dataframe(spark, "name string, part int", rows)


def test_scratch_scope_cleans_up_its_directories_across_threads(spark):
    outer = stage(spark.range(1))
    with scratch_scope():
        inner = run_concurrently(
            spark, lambda: stage(spark.range(2)), lambda: stage(spark.range(3))
        )
        assert [staged.rows.count() for staged in inner] == [2, 3]
    assert not any(files.exists(spark, staged.path) for staged in inner)
    assert outer.path.startswith(shared_folder(spark)) and outer.rows.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "/shared"
    assert shared_folder(cluster_session) == "/shared"


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert table.read().collect() == []
    assert table.read().schema == table.schema


def test_replace_partitions_can_read_target_table_and_preserves_other_partitions(
    spark, table
):
    table.append(make_name_part_df(spark, ("a", 1), ("b", 2)))
    table.replace_partitions(
        table.read().where("part = 1").withColumn("name", upper("name"))
    )
    assert values(table.read(), "name") == ["A", "b"]


def test_failed_partition_overwrite_preserves_existing_rows(spark, table):
    table.append(make_name_part_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = raise_error(concat(lit("made-up failure of "), "name")).cast(
            "string"
        )
        table.replace_partitions(
            table.read().withColumn("name", failing_expr), grouped=True
        )
    assert values(table.read(), "name") == ["a"]


def test_append_does_not_commit_pending_files_from_killed_job(spark, table):
    table.append(make_name_part_df(spark, ("a", 1)))
    (task_output_file,) = data_files(table.path)
    pending_dir = Path(table.path, "_temporary/0/task_0_m_0/part=1")
    pending_dir.mkdir(parents=True)
    shutil.copy(task_output_file, pending_dir / "part-killed.parquet")

    table.append(make_name_part_df(spark, ("b", 1)))
    assert values(table.read(), "name") == ["a", "b"]


def test_compaction_reduces_file_count_and_preserves_rows(spark, table):
    for name in "abc":
        table.append(make_name_part_df(spark, (name, 1), (name, 2)))
    rows_before = values(table.read(), "name", "part")
    table.compact(1)
    assert values(table.read(), "name", "part") == rows_before
    files_per_partition = Counter(file.parent.name for file in data_files(table.path))
    assert files_per_partition == {"part=1": 1, "part=2": 3}


def test_upsert_keeps_key_in_original_partition_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    table_schema = schema(name=TEXT, seen=TIME, week=DATE)
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), table_schema, "week", key="name", time="seen"
    )

    def upsert(*rows: tuple) -> set[str]:
        files_before = data_files(table.path)
        table.upsert(
            make_dataframe(spark, "name string, seen timestamp_ntz", rows),
            max_row_aggregates("seen"),
        )
        return {file.parent.name for file in data_files(table.path) ^ files_before}

    first_week = "week=2025-02-17"
    second_week = "week=2025-02-24"
    assert upsert(("old", NOON), ("idle", NOON), ("young", at(days=7))) == {
        first_week,
        second_week,
    }
    assert upsert(("old", at(days=30)), ("young", NOON)) == {first_week}
    assert upsert(("old", at(days=30)), ("new", at(days=8))) == {second_week}
    assert values(table.read(), "name", "seen") == [
        ("idle", NOON),
        ("new", at(days=8)),
        ("old", at(days=30)),
        ("young", at(days=7)),
    ]
