"""Tests for the streaming jobs, which are stopped after each delivery and resumed from their checkpoints."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from swapflow.definitions import load_definition
from swapflow.jobs.corrections import merge_late_rows
from swapflow.jobs.prices import load_prices
from swapflow.plans.first_trades import FIRST_TIME
from swapflow.sources.feeds import heartbeat, read_feed
from swapflow.sources.schemas import RAW_TABLE_SCHEMAS
from swapflow.sources.tables import Sources, read_first_trades, read_price_pages
from swapflow.storage.warehouse import ENRICHMENT_STREAM, Warehouse
from swapflow.streaming import enrichment, upserts
from swapflow.streaming.closing import close_due_slices
from swapflow.streaming.progress import logged_progress
from swapflow.streaming.sinks import await_all, start_foreach_batch
from swapflow.streaming.volume import VOLUME_STREAM, start_token_volume
from tests.support.compare import assert_matches_sql, data_files, values
from tests.support.rows import (
    NOON,
    make_arrow_table,
    at,
    make_bar,
    block,
    make_listing,
    page,
    make_swap,
    make_trade,
    with_swaps,
)

RUN_AT = at(minutes=10)
JUST_AFTER_RUN = at(minutes=10, milliseconds=2)


class FeedFileWriter:
    """Writes Parquet files to the streaming source directories."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        for table in RAW_TABLE_SCHEMAS:
            (folder / table).mkdir(parents=True)

    def deliver(self, **rows_by_table: list[dict]) -> None:
        for table, rows in rows_by_table.items():
            file = self.folder / table / f"{next(self.numbers)}.parquet"
            pq.write_table(make_arrow_table(rows, RAW_TABLE_SCHEMAS[table]), file)

    def beat(self, timestamp: datetime, *tables: str) -> None:
        for table in tables or ("trades", "swaps"):
            row = (
                heartbeat(self.spark, RAW_TABLE_SCHEMAS[table], timestamp)
                .first()
                .asDict()
            )
            self.deliver(**{table: [row]})

    def feed(self, table: str) -> DataFrame:
        return read_feed(self.spark, str(self.folder / table), RAW_TABLE_SCHEMAS[table])

    def feeds(self, watermark_delay: timedelta = timedelta(0)) -> enrichment.Feeds:
        return enrichment.Feeds(
            self.feed("trades"), self.feed("swaps"), watermark_delay
        )


@pytest.fixture
def loader(spark, tmp_path) -> FeedFileWriter:
    return FeedFileWriter(spark, tmp_path / "feeds")


def delete_last_commit(warehouse: Warehouse, query_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch was written."""
    commits_dir = Path(warehouse.path("checkpoints", query_name, "commits"))
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_matching_waits_for_slower_feed_and_quarantines_late_rows(loader, warehouse):
    def run_stream() -> list[tuple]:
        await_all(enrichment.start_matching(loader.feeds(), warehouse))
        return values(warehouse.matched_trades.read(), "signature", "market_id")

    matched_trade = make_trade("patient")
    unmatched_trade = make_trade("jilted")
    future_trade = make_trade("misdated", block_time=at(days=400), ingested_at=NOON)
    loader.deliver(
        trades=[matched_trade, unmatched_trade, future_trade],
        swaps=[make_swap(future_trade)],
    )
    loader.beat(RUN_AT)
    assert run_stream() == []

    loader.deliver(**with_swaps([matched_trade | {"ingested_at": RUN_AT}]))
    loader.beat(at(hours=1), "trades")
    assert run_stream() == []

    loader.deliver(swaps=[make_swap(unmatched_trade, ingested_at=JUST_AFTER_RUN)])
    loader.beat(at(hours=2), "trades")
    assert run_stream() == [("jilted", None), ("patient", "pool of coin")]
    quarantined_df = warehouse.set_aside(enrichment.MATCHING_STREAM).read()
    assert values(quarantined_df, "source_table", "signature", "reason") == [
        ("swaps", "jilted", "late")
    ]


def test_sandwich_alert_is_emitted_once_for_out_of_order_rows(loader, warehouse):
    def run_stream() -> list[tuple]:
        await_all(
            enrichment.start_sandwich_alerts(
                loader.feeds(timedelta(minutes=1)), warehouse
            )
        )
        return values(warehouse.sandwich_alerts.read(), "attacker", "victim")

    front_run, victim, back_run = block("bot:B victim:B bot:S")
    loader.deliver(trades=[back_run, victim], swaps=[make_swap(front_run)])
    loader.beat(at(minutes=10, seconds=59))
    assert run_stream() == []

    loader.deliver(
        trades=[front_run, victim], swaps=[make_swap(victim), make_swap(back_run)]
    )
    loader.beat(at(minutes=12))
    assert run_stream() == [("bot", "victim")]

    delete_last_commit(warehouse, "alerts")
    assert run_stream() == [("bot", "victim")]


def test_enrichment_retains_coin_state_and_replays_without_duplicates(
    spark, source_of, loader, warehouse
):
    launch_time = at(seconds=30)
    future_time = at(days=9)
    source = source_of(
        price_pages=[page(1, [make_bar(NOON)])],
        first_trades=[make_listing("old", future_time)],
    )
    load_prices(read_price_pages(spark, source), warehouse)
    first_trades_df = read_first_trades(spark, source)

    def run_stream() -> list[tuple]:
        await_all(
            enrichment.start_enrichment(loader.feeds(), first_trades_df, warehouse)
        )
        return values(warehouse.enriched.read(), "signature", FIRST_TIME, "sol_price")

    matched_trades = [
        make_trade("first", block_time=launch_time),
        make_trade("next", block_time=at(minutes=5)),
    ]
    loader.deliver(**with_swaps(matched_trades))
    loader.deliver(trades=[make_trade("early"), make_trade("listed", coin="old")])
    loader.beat(JUST_AFTER_RUN)
    first_slice_rows = [
        ("early", None, 100),
        ("first", launch_time, 100),
        ("listed", future_time, 100),
    ]
    assert run_stream() == first_slice_rows

    delete_last_commit(warehouse, "enrichment")
    loader.beat(at(hours=1))
    assert run_stream() == [*first_slice_rows, ("next", launch_time, None)]


def test_volume_window_is_emitted_when_its_last_slice_closes(loader, warehouse):
    def run_stream() -> list[tuple]:
        await_all(start_token_volume(loader.feed("trades"), warehouse))
        return values(
            warehouse.token_volume.read(), "window_end", "trades", "sell_lamports"
        )

    loader.deliver(trades=[make_trade(), make_trade("no direction", direction=None)])
    assert run_stream() == []

    sell_trade = make_trade(direction="S", lamports=7)
    late_trade = make_trade("late", ingested_at=JUST_AFTER_RUN)
    loader.deliver(trades=[make_trade(ingested_at=RUN_AT), sell_trade, late_trade])
    assert run_stream() == [(at(minutes=5), 2, 7)]

    loader.beat(at(hours=1))
    assert run_stream() == [(at(minutes=minutes), 2, 7) for minutes in (5, 10, 15)]


def test_records_arriving_for_closed_slice_are_quarantined(
    spark, loader, warehouse, caplog
):
    def run_stream() -> list[tuple]:
        with logged_progress(spark):
            await_all(start_token_volume(loader.feed("trades"), warehouse))
        return values(
            warehouse.set_aside(VOLUME_STREAM).read(), "reason", *make_trade()
        )

    loader.beat(at(hours=1))
    assert run_stream() == []

    loader.deliver(trades=[make_trade()] * 2)
    assert run_stream() == [("closed", *make_trade().values())] * 2
    assert "set aside 2 rows" in caplog.text
    assert warehouse.token_volume.read().collect() == []

    delete_last_commit(warehouse, VOLUME_STREAM)
    assert len(run_stream()) == 2


def test_close_due_slices_permanently_closes_only_due_slices_on_idle_feeds(
    loader, warehouse
):
    def close_slices_and_run(now: datetime) -> list[str]:
        close_due_slices(warehouse, enrichment.MATCHING_STREAM, now)
        await_all(
            enrichment.start_matching(loader.feeds(timedelta(minutes=1)), warehouse)
        )
        return values(warehouse.matched_trades.read(), "signature")

    loader.deliver(
        trades=[make_trade("due"), make_trade("next", block_time=at(minutes=5))]
    )
    assert close_slices_and_run(at(minutes=10, microseconds=-1)) == []
    assert close_slices_and_run(RUN_AT) == ["due"]

    files_before = data_files(warehouse.matched_trades.path)
    loader.deliver(trades=[make_trade("delayed", ingested_at=RUN_AT)])
    assert close_slices_and_run(NOON) == ["due"]
    assert data_files(warehouse.matched_trades.path) == files_before
    quarantined_df = warehouse.set_aside(enrichment.MATCHING_STREAM).read()
    assert values(quarantined_df, "signature", "reason") == [("delayed", "closed")]


def read_raw_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def test_out_of_order_stream_matches_backfill_after_merging_late_rows(
    spark, awkward, loader, warehouse
):
    sources = Sources.from_folder(spark, awkward)
    load_prices(sources.price_pages, warehouse)
    for batch_index in range(2):
        loader.deliver(
            **{
                name: read_raw_rows(awkward, name)[batch_index::2]
                for name in ("trades", "swaps")
            }
        )
        close_due_slices(warehouse, ENRICHMENT_STREAM, at(days=900 * batch_index))
        await_all(
            enrichment.start_enrichment(loader.feeds(), sources.first_trades, warehouse)
        )
    quarantined_df = warehouse.set_aside(ENRICHMENT_STREAM).read()
    assert set(values(quarantined_df, "reason")) == {"closed", "late"}

    merge_late_rows(sources, warehouse)
    enriched_df = warehouse.enriched.read().drop("transaction_id")
    assert_matches_sql(enriched_df, load_definition("enriched_rows"), awkward)


def test_late_swap_corrects_first_trade_of_new_coin(
    spark, source_of, loader, warehouse
):
    first_trades_df = read_first_trades(
        spark, source_of(first_trades=[make_listing("old", NOON)])
    )
    late_swap = make_swap(
        make_trade(block_time=at(days=-30), ingested_at=at(days=9)), market_id="first"
    )
    for swaps in (
        [make_swap(make_trade()), make_swap(make_trade(coin="old"))],
        [late_swap],
    ):
        loader.deliver(swaps=swaps)
        await_all(
            upserts.start_new_coins(loader.feed("swaps"), first_trades_df, warehouse)
        )
    assert warehouse.new_coins.read().drop("week").collect() == [
        ("coin", at(days=-30), at(days=-30).date(), "first", at(seconds=1))
    ]


def test_older_swap_does_not_overwrite_pool_state(loader, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "BATCHES_PER_SETTLEMENT", 2)
    (query,) = upserts.start_pool_states(
        loader.feed("swaps"), warehouse, every=timedelta(0)
    )
    try:
        for second, balance in ((1, 10), (2, 20), (0, 30), (3, 0)):
            swap = make_swap(
                make_trade(block_time=at(seconds=second)),
                quote_pool_balance_after=balance,
            )
            loader.deliver(swaps=[swap])
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.pool_states.read(), "native_after") == [20]
    assert values(warehouse.pool_states.settled.read(), "native_after") == [20]
    assert warehouse.pool_states.changes.is_empty()


def test_live_prices_count_each_page_once_on_batch_replay(loader, warehouse):
    def run_stream() -> list[tuple]:
        await_all(upserts.start_live_prices(loader.feed("price_pages"), warehouse))
        return values(warehouse.live_prices.read(), "sol_price", "page_id", "pages")

    loader.deliver(
        price_pages=[page(1, [make_bar(NOON), make_bar(NOON, None)], at(hours=1))]
    )
    assert run_stream() == [(None, 1, 1)]

    # The truncated response body is synthetic test data.
    loader.deliver(price_pages=[page(2, [make_bar(NOON, "99")]), page(3, "[[17")])
    assert run_stream() == [(None, 1, 2)]

    delete_last_commit(warehouse, "live_prices")
    assert run_stream() == [(None, 1, 2)]
    assert values(warehouse.price_rejects.read(), "page_id", "reason") == [
        (3, "malformed")
    ]


def test_query_failure_stops_other_queries(loader, warehouse):
    def fail_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        raise OSError("made-up failure")

    loader.deliver(trades=[make_trade()])
    idle_query = start_foreach_batch(
        loader.feed("swaps"), fail_batch, warehouse, "idle", timedelta(seconds=1)
    )
    failing_query = start_foreach_batch(
        loader.feed("trades"), fail_batch, warehouse, "failing", None
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all([idle_query, failing_query])
    assert not idle_query.isActive
