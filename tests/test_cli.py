"""CLI tests, run in-process on the shared test SparkSession."""

import json
import re
import shutil
from pathlib import Path

import pytest

from swapflow.catalog import discover_queries
from swapflow.cli import STREAMS, main
from tests.support.compare import values
from tests.support.rows import NOON, at, make_bar, page, make_trade, with_swaps


@pytest.fixture
def source(source_of) -> str:
    trades = [make_trade("prompt"), make_trade("late", ingested_at=at(hours=1))]
    return source_of(**with_swaps(trades), price_pages=[page(1, [make_bar(NOON)])])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_entries = [
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line
    ]
    assert set(discover_queries()) <= set(help_entries)


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(discover_queries())


def test_load_and_maintenance_commands_end_to_end(source, warehouse, capsys):
    target_args = ["--target", warehouse.folder]
    path_args = ["--source", source, *target_args]

    main(["run-due", *path_args, "--clock", "2025-02-20T15:10:07+03:00"])
    assert values(warehouse.enriched.read(), "signature") == ["prompt"]

    main(["merge-late", *path_args, "--landed-since", "2025-02-20T12:30"])
    main(["reprice", *path_args])
    main(["compact", *target_args, "--day", "2025-02-20"])
    main(["check", *target_args])
    assert capsys.readouterr().out.count(" 0 of 2 rows fail") == 9
    main(["reconcile", *path_args])
    assert "Dates to rebuild: none" in capsys.readouterr().out

    warehouse.enriched.append(warehouse.enriched.read())
    with pytest.raises(SystemExit, match="id_unique"):
        main(["check", *target_args])
    main(["rebuild-date", *path_args, "--day", "2025-02-20"])
    assert values(warehouse.enriched.read(), "signature") == ["late", "prompt"]


def test_query_writes_result_and_tables_to_given_paths(
    spark, source, warehouse, tmp_path
):
    path_args = ["--source", source, "--store-in", warehouse.folder]
    main(["query", "price_load", *path_args, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(NOON, 100, 1)]
    assert warehouse.prices.read().count() == 1
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["query", "trade_dedup", *path_args])


def test_page_files_are_loaded(warehouse, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "noon.json").write_text(json.dumps([make_bar(NOON)]))
    main(
        [
            "load-page-files",
            "--pages",
            str(tmp_path / "pages"),
            "--target",
            warehouse.folder,
        ]
    )
    assert values(warehouse.prices.read(), "minute_utc", "sol_price") == [(NOON, 100)]


def test_stream_processes_available_files_and_stops(source, warehouse, tmp_path):
    (tmp_path / "feeds" / "swaps").mkdir(parents=True)
    shutil.copy(f"{source}/swaps.parquet", tmp_path / "feeds" / "swaps")
    path_args = [
        "--feeds",
        str(tmp_path / "feeds"),
        "--source",
        source,
        "--target",
        warehouse.folder,
    ]
    main(["stream", "pool-states", *path_args])
    assert values(warehouse.pool_states.read(), "market_id") == ["pool of coin"]


def test_close_slices_finalizes_windows_of_idle_stream(source_of, warehouse, tmp_path):
    source = source_of(trades=[make_trade()])
    target_args = ["--target", warehouse.folder]
    (tmp_path / "feeds" / "trades").mkdir(parents=True)
    shutil.copy(f"{source}/trades.parquet", tmp_path / "feeds" / "trades")
    main(["close-slices", "volume", *target_args, "--clock", "2025-02-20T12:10"])
    main(
        [
            "stream",
            "volume",
            "--feeds",
            str(tmp_path / "feeds"),
            "--source",
            source,
            *target_args,
        ]
    )
    assert values(warehouse.token_volume.read(), "window_end") == [at(minutes=5)]


@pytest.mark.parametrize("job", STREAMS)
def test_every_stream_starts_on_empty_feeds(job, source, warehouse, tmp_path):
    for table in ("trades", "swaps", "price_pages"):
        (tmp_path / "feeds" / table).mkdir(parents=True)
    path_args = [
        "--feeds",
        str(tmp_path / "feeds"),
        "--source",
        source,
        "--target",
        warehouse.folder,
    ]
    main(["stream", job, *path_args, "--disorder", "30", "--files-per-batch", "10"])
    assert Path(warehouse.path("checkpoints")).is_dir()
