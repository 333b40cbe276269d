"""Tests for job output, idempotency and failure recovery."""

import shutil
from dataclasses import replace
from datetime import date, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from swapflow.definitions import load_definition
from swapflow.functions.times import is_late
from swapflow.jobs import compaction, corrections, slices
from swapflow.jobs.backfill import backfill, rebuild_date
from swapflow.jobs.compaction import compact_date
from swapflow.jobs.corrections import merge_late_rows, reprice
from swapflow.jobs.queries import enriched_table_checks, source_quarantine
from swapflow.jobs.reconciliation import dates_to_rebuild, reconcile
from swapflow.jobs.slices import done_until, due_slice, run_due_slices, run_slice
from swapflow.jobs.validation import (
    TableIntegrityError,
    check_enriched,
    require_unique_ids,
)
from swapflow.plans.first_trades import FIRST_TIME
from swapflow.sources.tables import Sources, read_price_pages
from swapflow.storage.table import Table
from swapflow.storage.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    values,
)
from tests.support.rows import (
    NOON,
    at,
    make_bar,
    block,
    page,
    make_swap,
    make_trade,
    with_swaps,
)

TODAY, TOMORROW = NOON.date(), at(days=1).date()


@pytest.fixture
def sources_of(spark, source_of):
    return lambda **tables: Sources.from_folder(spark, source_of(**tables))


def assert_stored_matches_definition(warehouse, name: str, source: str) -> None:
    stored_df = warehouse.enriched.read()
    require_unique_ids(stored_df)
    assert_matches_sql(stored_df.drop("transaction_id"), load_definition(name), source)


def dates_written_since(files_before: set[Path], warehouse) -> set[date]:
    partition_dirs = {
        file.parent.name for file in files_before ^ data_files(warehouse.enriched.path)
    }
    return {
        date.fromisoformat(name.removeprefix("block_date_utc="))
        for name in partition_dirs
    }


def assert_matches_full_rebuild(warehouse, sources: Sources) -> None:
    rebuilt = Warehouse.at(warehouse.spark)
    backfill(sources, rebuilt)
    assert_same_rows(warehouse.enriched.read(), rebuilt.enriched.read())


def corrupt_partition(warehouse, day: date) -> None:
    """Overwrite a date partition's files with invalid Parquet so any job reading them fails."""
    for file in Path(warehouse.enriched.path).glob(f"*={day}/*.parquet"):
        file.write_text("not Parquet")


def test_ranged_backfills_match_full_rerun_on_duplicated_input(
    spark, awkward, warehouse
):
    sources = Sources.from_folder(spark, awkward)
    backfill(sources, warehouse, start=TOMORROW)
    backfill(sources, warehouse, end=TOMORROW)
    rows = warehouse.enriched.read().collect()
    coins = warehouse.dictionary.read().collect()

    trades, swaps = (
        df.union(df.orderBy("signature")) for df in (sources.trades, sources.swaps)
    )
    backfill(replace(sources, trades=trades, swaps=swaps), warehouse)
    assert_same_rows(warehouse.enriched.read(), rows)
    assert_same_rows(warehouse.dictionary.read(), coins)
    rejects = warehouse.price_rejects.read().drop("body")
    assert_matches_sql(rejects, load_definition("price_page_rejects"), awkward)


def test_due_slice_converts_clock_to_utc():
    clock = at(hours=3, minutes=10, seconds=7).replace(
        tzinfo=timezone(timedelta(hours=3))
    )
    assert due_slice(clock) == (NOON, at(minutes=5))


def test_adjacent_and_repeated_runs_write_each_trade_once(sources_of, warehouse):
    trades = [
        make_trade(f"second {second}", block_time=at(seconds=second))
        for second in (0, 299, 300)
    ]
    sources = sources_of(
        **with_swaps([*trades, make_trade("too late", ingested_at=at(minutes=11))])
    )
    for minutes in (10, 15, 10):
        run_slice(sources, warehouse, at(minutes=minutes))
    assert values(warehouse.enriched.read(), "signature") == [
        row["signature"] for row in trades
    ]
    assert values(warehouse.dictionary.read(), "registered_at") == [at(minutes=10)]


def test_retry_with_late_swap_does_not_duplicate_trade(sources_of, warehouse):
    late_swap = make_swap(make_trade(), ingested_at=at(minutes=10, seconds=20))
    sources = sources_of(trades=[make_trade()], swaps=[late_swap])
    for seconds in (5, 40):
        run_slice(sources, warehouse, at(minutes=10, seconds=seconds))
    assert values(warehouse.enriched.read(), "signature", "market_id") == [
        ("sig", None)
    ]


def test_scheduled_runs_preserve_rows_backfilled_with_late_data(sources_of, warehouse):
    others = [
        make_trade("yesterday", block_time=at(days=-1)),
        make_trade("tomorrow", block_time=at(days=1)),
    ]
    late_swap = make_swap(make_trade(), ingested_at=at(hours=1))
    sources = sources_of(trades=[make_trade(), *others], swaps=[late_swap])
    backfill(sources, warehouse, TODAY, TOMORROW)
    run_due_slices(sources, warehouse, at(days=2), first_date=TODAY)
    stored_rows = values(warehouse.enriched.read(), "signature", "market_id")
    assert stored_rows == [("sig", "pool of coin"), ("tomorrow", None)]


def test_rerun_completes_partially_written_join_fan_out(sources_of, warehouse):
    swaps = [make_swap(make_trade(), market_id=pool) for pool in ("one", "two")]
    for source_swaps in (swaps[:1], swaps):
        run_slice(
            sources_of(trades=[make_trade()], swaps=source_swaps),
            warehouse,
            at(minutes=10),
        )
    assert values(warehouse.enriched.read(), "market_id") == ["one", "two"]


def test_scheduled_runs_resume_after_failed_append_or_checkpoint(
    spark, awkward, warehouse
):
    sources = Sources.from_folder(spark, awkward)
    run_due_slices(sources, warehouse, at(hours=3, minutes=12))
    for failing_step, clock in (
        ("append_missing", at(hours=12)),
        ("_record_progress", at(days=6)),
    ):
        with patch.object(slices, failing_step, side_effect=OSError), pytest.raises(
            OSError
        ):
            run_due_slices(sources, warehouse, clock)
    assert done_until(warehouse) == at(hours=3, minutes=5)

    run_due_slices(sources, warehouse, at(days=30))
    assert_stored_matches_definition(warehouse, "scheduled_run_rows", awkward)

    files_before = data_files(warehouse.enriched.path)
    run_due_slices(sources, warehouse, at(days=30, minutes=4))
    assert data_files(warehouse.enriched.path) == files_before


def test_late_merge_completes_table_and_rerun_is_noop(spark, awkward, warehouse):
    sources = Sources.from_folder(spark, awkward)
    backfill(sources.where(~is_late()), warehouse)
    assert merge_late_rows(sources, warehouse)
    assert_stored_matches_definition(warehouse, "enriched_rows", awkward)

    files_before = data_files(warehouse.enriched.path) | data_files(
        warehouse.dictionary.path
    )
    assert merge_late_rows(sources, warehouse) == []
    assert (
        data_files(warehouse.enriched.path) | data_files(warehouse.dictionary.path)
        == files_before
    )


def test_late_merge_rewrites_only_changed_partitions(sources_of, warehouse):
    late_arrival = {"ingested_at": at(days=5)}
    same_coin_tomorrow = make_trade("tomorrow", block_time=at(days=1), slot=2)
    unaffected = make_trade("unaffected", block_time=at(days=2), slot=3, coin="other")
    tables = with_swaps(
        [*block("bot:B victim:B bot:S"), same_coin_tomorrow, unaffected]
    )
    tables["trades"].append(unaffected | late_arrival)
    tables["swaps"][1] |= late_arrival
    tables["swaps"].append(
        make_swap(make_trade("earlier", block_time=at(hours=-1))) | late_arrival
    )
    sources = sources_of(**tables)
    backfill(sources.where(~is_late()), warehouse)
    files_before = data_files(warehouse.enriched.path)

    assert merge_late_rows(sources, warehouse, landed_since=at(days=6)) == []
    assert merge_late_rows(sources, warehouse, landed_since=at(days=5)) == [
        TODAY,
        TOMORROW,
    ]
    assert dates_written_since(files_before, warehouse) == {TODAY, TOMORROW}
    assert values(warehouse.enriched.read(), "slot", "mev_type", FIRST_TIME) == [
        *[(1, "B", at(hours=-1))] * 3,
        (2, "", at(hours=-1)),
        (3, "", at(days=2)),
    ]


def test_rebuild_overwrites_only_target_partition(sources_of, warehouse):
    on_time = [make_trade("today"), make_trade("tomorrow", block_time=at(days=1))]
    late = [row | {"signature": "late", "ingested_at": at(days=3)} for row in on_time]
    sources = sources_of(**with_swaps(on_time + late))
    backfill(sources.where(~is_late()), warehouse)
    files_before = data_files(warehouse.enriched.path)

    for day in (TODAY, TODAY, date(2025, 1, 1)):
        rebuild_date(sources, warehouse, day)
    assert dates_written_since(files_before, warehouse) == {TODAY}
    assert values(warehouse.enriched.read(), "signature") == [
        "late",
        "today",
        "tomorrow",
    ]


def test_reprice_fills_missing_and_updates_revised_prices(
    spark, source_of, sources_of, warehouse
):
    times = [NOON, at(minutes=1), at(days=1)]
    tables = with_swaps([make_trade(block_time=time) for time in times])
    backfill(
        sources_of(
            **tables, price_pages=[page(1, [make_bar(NOON), make_bar(times[2])])]
        ),
        warehouse,
    )

    updated_source = source_of(
        price_pages=[page(2, [make_bar(NOON, "110"), make_bar(times[1], "120")])]
    )
    assert reprice(read_price_pages(spark, updated_source), warehouse) == [TODAY]
    stored_rows = values(
        warehouse.enriched.read(), "block_time_utc", "usdt_amount", "liquidity_after"
    )
    assert stored_rows == [(NOON, 110, 660), (times[1], 120, 720), (times[2], 100, 600)]


def test_checks_count_violations_and_reject_bad_partitioning_or_schema(
    spark, sources_of, warehouse
):
    backfill(
        sources_of(**with_swaps([make_trade("one"), make_trade("two")])), warehouse
    )
    table = warehouse.enriched
    invalid_columns = {
        "block_date_utc": lit(date(2020, 1, 1)),
        "mev_victim_flg": lit(1),
    }
    table.append(table.read().where("signature = 'one'").withColumns(invalid_columns))

    assert dict(
        values(check_enriched(table).where("NOT passed"), "check_name", "violations")
    ) == {
        "id_unique": 2,
        "partition_date": 1,
        "start_date": 1,
        "mev_consistent": 1,
        "has_price": 3,
    }
    with pytest.raises(TableIntegrityError, match="2 rows"):
        require_unique_ids(table.read())

    unpartitioned, retyped = (
        replace(table, path=warehouse.path(name)) for name in ("flat", "retyped")
    )
    table.read().write.parquet(unpartitioned.path)
    retyped.append(table.read().withColumn("slot", col("slot").cast("int")))
    with pytest.raises(TableIntegrityError, match="not partitioned"):
        check_enriched(unpartitioned)
    with pytest.raises(TableIntegrityError, match="schema in slot"):
        check_enriched(retyped)


def test_quarantine_stores_every_record_with_its_first_violation(
    spark, source_of, warehouse
):
    trades = [
        make_trade("good", fee=None),
        *[make_trade("direction", direction="b", lamports=None)] * 2,
        make_trade("missing", coin_amount=0, lamports=None),
        make_trade("zero", lamports=0),
    ]
    swaps = [make_swap(make_trade("negative"), base_pool_balance_after=-1)]
    rejected_df = source_quarantine(
        spark, source_of(trades=trades, swaps=swaps), warehouse.folder
    )
    assert values(rejected_df, "signature", "reason", "copies") == [
        ("direction", "bad_direction", 2),
        ("missing", "missing_value", 1),
        ("negative", "negative_balance", 1),
        ("zero", "zero_value", 1),
    ]
    accepted_df = spark.read.parquet(
        warehouse.path("screened", "trades", "verdict=accepted")
    )
    assert values(accepted_df, "signature", "lamports") == [("good", -(10**9))]


def test_quarantine_clears_corrected_record(spark, source_of, warehouse):
    for lamports, expected in ((0, ["sig"]), (5, [])):
        source = source_of(trades=[make_trade("good"), make_trade(lamports=lamports)])
        assert (
            values(source_quarantine(spark, source, warehouse.folder), "signature")
            == expected
        )


@pytest.mark.parametrize("job", ["rebuild", "ranged backfill"])
def test_partition_is_cleared_when_its_source_trades_are_deleted(
    sources_of, warehouse, job
):
    tomorrow_trade = make_trade("tomorrow", block_time=at(days=1), coin="other")
    backfill(sources_of(**with_swaps([make_trade("today"), tomorrow_trade])), warehouse)
    updated_sources = sources_of(**with_swaps([tomorrow_trade]))
    if job == "rebuild":
        rebuild_date(updated_sources, warehouse, TODAY)
    else:
        backfill(updated_sources, warehouse, TODAY, TOMORROW)
    assert_matches_full_rebuild(warehouse, updated_sources)
    assert values(check_enriched(warehouse.enriched), "checked") == [1] * 9


def test_backfill_rerun_updates_first_trade_time_from_late_swap(sources_of, warehouse):
    tables = with_swaps([make_trade()])
    backfill(sources_of(**tables), warehouse)
    tables["swaps"].append(
        make_swap(make_trade(block_time=at(hours=-1)), ingested_at=at(days=1))
    )
    backfill(sources := sources_of(**tables), warehouse)
    assert_matches_full_rebuild(warehouse, sources)
    assert values(warehouse.dictionary.read(), FIRST_TIME) == [at(hours=-1)]


def test_reprice_recovers_from_failure_and_drops_withdrawn_price(sources_of, warehouse):
    tables = with_swaps([make_trade()])
    pages = [page(1, [make_bar(NOON)]), page(2, [make_bar(NOON, None)])]
    backfill(sources_of(**tables, price_pages=pages[:1]), warehouse)
    sources = sources_of(**tables, price_pages=pages)
    with patch.object(corrections, "_rewrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        reprice(sources.price_pages, warehouse)
    assert reprice(sources.price_pages, warehouse) == [TODAY]
    assert_matches_full_rebuild(warehouse, sources)


def test_late_merge_recovers_from_failure_after_dictionary_update(
    sources_of, warehouse
):
    tables = with_swaps([make_trade("tomorrow", block_time=at(days=1))])
    tables["swaps"].append(make_swap(make_trade("earlier", ingested_at=at(days=5))))
    sources = sources_of(**tables)
    backfill(sources.where(~is_late()), warehouse)
    with patch.object(corrections, "_rewrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        merge_late_rows(sources, warehouse)
    assert merge_late_rows(sources, warehouse, landed_since=at(days=6)) == [TOMORROW]
    assert_matches_full_rebuild(warehouse, sources)


def test_corrections_do_not_read_unaffected_partitions(sources_of, warehouse):
    late = make_trade("late", block_time=at(hours=1), ingested_at=at(days=5))
    tables = with_swaps(
        [make_trade(), late, make_trade("tomorrow", block_time=at(days=1))]
    )
    pages = [
        page(1, [make_bar(at(days=1))]),
        page(2, [make_bar(NOON), make_bar(at(hours=1))]),
    ]
    backfill(sources_of(**tables, price_pages=pages[:1]).where(~is_late()), warehouse)
    sources = sources_of(**tables, price_pages=pages)

    corrupt_partition(warehouse, TOMORROW)
    assert merge_late_rows(sources, warehouse) == [TODAY]
    assert reprice(sources.price_pages, warehouse) == [TODAY]
    corrupt_partition(warehouse, TODAY)
    assert reprice(sources.price_pages, warehouse) == []


def test_checks_detect_missing_column_in_latest_partition_without_rewriting(
    spark, source_of, warehouse
):
    source = source_of(**with_swaps([make_trade()]))
    assert (
        values(enriched_table_checks(spark, source, warehouse.folder), "checked")
        == [1] * 9
    )
    missing_column_df = warehouse.enriched.read().drop("usdt_amount", "block_date_utc")
    missing_column_df.write.parquet(
        f"{warehouse.enriched.path}/block_date_utc={TOMORROW}"
    )

    files_before = data_files(warehouse.enriched.path)
    with pytest.raises(TableIntegrityError, match="lacks usdt_amount"):
        enriched_table_checks(spark, source, warehouse.folder)
    assert data_files(warehouse.enriched.path) == files_before


@pytest.fixture
def fragmented(sources_of, warehouse) -> list:
    """Write three files to each of two date partitions and return their rows."""
    backfill(
        sources_of(**with_swaps([make_trade(), make_trade(block_time=at(days=1))])),
        warehouse,
    )
    df = warehouse.enriched.read()
    for copy_id in "ab":
        warehouse.enriched.append(df.withColumn("transaction_id", lit(copy_id)))
    return warehouse.enriched.read().collect()


def test_compaction_preserves_rows_in_one_file_and_rerun_is_noop(warehouse, fragmented):
    files_before = data_files(warehouse.enriched.path)
    compact_date(warehouse, TODAY)
    assert dates_written_since(files_before, warehouse) == {TODAY}
    assert [warehouse.enriched.file_summary(day)[0] for day in (TODAY, TOMORROW)] == [
        1,
        3,
    ]
    assert_same_rows(warehouse.enriched.read(), fragmented)

    files_before = data_files(warehouse.enriched.path)
    for day in (TODAY, date(2025, 1, 1)):
        compact_date(warehouse, day)
    assert data_files(warehouse.enriched.path) == files_before


@pytest.mark.parametrize("moment", ["old files gone", "new files in place"])
def test_failed_compaction_recovers_without_data_loss_or_duplicates(
    warehouse, fragmented, moment
):
    replace_partitions = Table.replace_partitions

    def fail_during_replace(table: Table, *args, **kwargs) -> None:
        if moment == "old files gone":
            shutil.rmtree(f"{table.path}/block_date_utc={TODAY}")
        else:
            replace_partitions(table, *args, **kwargs)
        raise OSError("made-up failure")

    with patch.object(Table, "replace_partitions", fail_during_replace), pytest.raises(
        OSError
    ):
        compact_date(warehouse, TODAY)
    compact_date(warehouse, TODAY)
    assert_same_rows(warehouse.enriched.read(), fragmented)
    assert warehouse.compaction_copy(TODAY).is_empty()


def test_compaction_leaves_table_unchanged_on_fingerprint_mismatch(
    warehouse, fragmented
):
    files_before = data_files(warehouse.enriched.path)
    with patch.object(compaction, "_fingerprint", side_effect=[1, 2]):
        with pytest.raises(TableIntegrityError, match="left as it was"):
            compact_date(warehouse, TODAY)
    assert data_files(warehouse.enriched.path) == files_before


def test_reconcile_reports_each_mismatch_type_until_backfilled(sources_of, warehouse):
    unchanged = make_trade("steady", block_time=at(days=-1))
    tomorrow = {"block_time": at(days=1)}
    backfill(
        sources_of(trades=[unchanged, make_trade("gone"), make_trade("changed")]),
        warehouse,
    )
    changed = make_trade("changed", slot=2, fee=None)
    sources = sources_of(trades=[unchanged, make_trade("new", **tomorrow), changed])

    mismatches = reconcile(sources, warehouse)
    report_columns = [
        "signature",
        "kind",
        "stored_rows",
        "expected_rows",
        "differing_columns",
    ]
    assert values(mismatches, *report_columns) == [
        ("changed", "different", 1, 1, "fee,slot"),
        ("gone", "surplus", 1, 0, None),
        ("new", "missing", 0, 1, None),
    ]
    assert dates_to_rebuild(mismatches) == [TODAY, TOMORROW]
    backfill(sources, warehouse, start=TODAY)
    assert reconcile(sources, warehouse).collect() == []
