"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from swapflow.operators import graph, lookup, pairs, shards, similarity, skew
from swapflow.session import build_session
from swapflow.storage.scratch import scratch_scope
from swapflow.storage.warehouse import Warehouse
from swapflow.wallets import rings
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_source

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Test queries are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def own_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The parent of the source directories sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """A source directory with a few thousand realistic trades spanning two weeks."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A source directory of edge cases: ties, nulls, extreme values and late-arriving rows."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A source directory with empty tables."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(tmp_path: Path) -> Callable[..., str]:
    """A factory that writes the given rows to a new source directory; other tables are empty."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so that small inputs exercise the plans for large, skewed data."""
    for module, name, limit in [
        (skew, "SMALL_GROUP_ROWS", 3),
        (skew, "LARGE_GROUP_ROWS", 12),
        (shards, "SMALL_GROUP_ROWS", 70),
        (shards, "MIN_SHARD_ROWS", 10),
        (shards, "MAX_SHARD_ROWS", 100),
        (lookup, "BROADCAST_LIMIT_BYTES", 0),
        (lookup, "ROWS_PER_SALT", 10),
        (pairs, "TILE_ROWS", 2),
        (similarity, "SMALL_BUCKET", 1),
        (graph, "LINKS_PER_SHARD", 2),
        (rings, "SMALL_MEETING", 3),
    ]:
        monkeypatch.setattr(module, name, limit)
