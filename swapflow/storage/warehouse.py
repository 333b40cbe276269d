"""Definitions of the tables that jobs maintain under a target folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import BinaryType, StructType

from swapflow.functions.amounts import EXACT_DECIMAL
from swapflow.functions.columns import max_row_aggregates
from swapflow.plans.enriched import ENRICHED_SCHEMA
from swapflow.plans.first_trades import FIRST_TIME, first_trade_columns
from swapflow.plans.records import BALANCE_COLUMNS
from swapflow.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FIRST_TRADES_SCHEMA,
    INT,
    SWAPS_SCHEMA,
    TEXT,
    TIME,
    TRADE_COLUMNS,
    TRADES_SCHEMA,
    schema,
)
from swapflow.storage.scratch import create_scratch_folder
from swapflow.storage.table import Backlog, KeyedTable, LiveTable, Table

ENRICHMENT_STREAM = "enrichment"

_QUOTE_SCHEMA = schema(
    minute_utc=TIME, sol_price=DOUBLE, page_id=BIGINT, fetched_at=TIME, bar_index=INT
)


@dataclass(frozen=True)
class Warehouse:
    """Catalog of the tables under `folder`, with their names, schemas and partitioning."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Warehouse":
        """Return the warehouse at `folder`, or a temporary one for a dry run if it is omitted."""
        return cls(spark, folder or create_scratch_folder(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.folder.rstrip("/"), *parts])

    @property
    def enriched(self) -> Table:
        """The published table of enriched trades."""
        return self._table(
            "trades_enriched", ENRICHED_SCHEMA, "block_date_utc", "block_time_utc"
        )

    @property
    def dictionary(self) -> KeyedTable:
        """Known coins. `registered_at` is set for coins inserted by a job with an as-of time."""
        columns = schema(FIRST_TRADES_SCHEMA, registered_at=TIME)
        return self._keyed("first_trades", columns, key="coin", time=FIRST_TIME)

    @property
    def moved_coins(self) -> Backlog:
        """Coins whose first trade may have changed since their enriched rows were written."""
        return Backlog(
            self.spark, self.path("pending", "moved_coins"), schema(coin=TEXT)
        )

    @property
    def repriced_dates(self) -> Backlog:
        """Dates whose prices may have changed since their enriched rows were written."""
        columns = schema(block_date_utc=DATE)
        return Backlog(self.spark, self.path("pending", "repriced_dates"), columns)

    def compaction_copy(self, day: date) -> Backlog:
        """Return the staging copy of a date's enriched rows used during compaction."""
        return Backlog(
            self.spark, self.path("pending", f"compaction-{day}"), ENRICHED_SCHEMA
        )

    def clock_ticks(self, stream: str) -> Backlog:
        """Return the heartbeats sent to `stream` to advance its watermark and close due slices."""
        return Backlog(
            self.spark, self.path("clocks", stream), schema(ingested_at=TIME)
        )

    def set_aside(self, stream: str) -> Table:
        """Return the quarantine table for rows that missed their slice in `stream`.

        It retains all raw columns and is partitioned by quarantine date.
        """
        columns = schema(
            StructType(
                [
                    *TRADES_SCHEMA,
                    *[
                        field
                        for field in SWAPS_SCHEMA
                        if field.name not in TRADES_SCHEMA.names
                    ],
                ]
            ),
            source_table=TEXT,
            reason=TEXT,
            set_aside_at=TIME,
            batch_id=BIGINT,
            set_aside_on=DATE,
        )
        return self._table(f"set_aside/{stream}", columns, "set_aside_on")

    @property
    def progress(self) -> Table:
        """Per-date high-water mark of scheduled runs: all slices before `done_until` are stored."""
        return self._table(
            "progress", schema(done_until=TIME, done_date=DATE), "done_date"
        )

    @property
    def prices(self) -> KeyedTable:
        """One SOL/USDT price per minute, with a reference to its source bar."""
        return self._keyed("prices", _QUOTE_SCHEMA, key="minute_utc", time="minute_utc")

    @property
    def loaded_pages(self) -> Table:
        """Pages already loaded into `prices`, partitioned by fetch month."""
        return self._table("loaded_pages", schema(page_id=BIGINT, month=DATE), "month")

    @property
    def price_rejects(self) -> Table:
        """Invalid price pages with their response bodies."""
        columns = schema(
            page_id=BIGINT,
            fetched_at=TIME,
            reason=TEXT,
            error_code=BIGINT,
            error_message=TEXT,
            bad_bars=BIGINT,
            body=TEXT,
        )
        return self._table("price_rejects", columns, "reason")

    @property
    def live_prices(self) -> KeyedTable:
        """Streaming counterpart of `prices`; `batch_id` is the last batch counted in `pages`."""
        columns = schema(_QUOTE_SCHEMA, pages=BIGINT, batch_id=BIGINT)
        return self._keyed("live_prices", columns, key="minute_utc", time="minute_utc")

    @property
    def new_coins(self) -> LiveTable:
        """Previously unknown coins detected in the swap stream."""
        columns = schema(
            FIRST_TRADES_SCHEMA, first_market_id=TEXT, first_ingested_at=TIME
        )
        first_swap = F.min(struct(FIRST_TIME, "first_market_id"))
        aggregates = [
            *first_trade_columns(F.min(FIRST_TIME)),
            first_swap["first_market_id"].alias("first_market_id"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        ]
        return self._live("new_coins", columns, "coin", "first_ingested_at", aggregates)

    @property
    def pool_states(self) -> LiveTable:
        """The latest balances and price of each pool paired with the native coin."""
        columns = schema(
            market_id=TEXT,
            coin=TEXT,
            block_time=TIME,
            signature=TEXT,
            native_after=BIGINT,
            token_after=BIGINT,
            price_sol=DOUBLE,
        )
        # Swaps within a second are unordered; the remaining columns are deterministic tie-breakers.
        aggregates = max_row_aggregates(
            "block_time",
            "signature",
            "native_after",
            "token_after",
            "coin",
            "price_sol",
        )
        return self._live("pool_states", columns, "market_id", "block_time", aggregates)

    @property
    def matched_trades(self) -> Table:
        """Streamed trades joined to their swaps, tagged with the micro-batch ID."""
        columns = schema(
            StructType([TRADES_SCHEMA[name] for name in TRADE_COLUMNS]),
            market_id=TEXT,
            **dict.fromkeys(BALANCE_COLUMNS, BIGINT),
            batch_id=BIGINT,
            block_date_utc=DATE,
        )
        return self._table("matched_trades", columns, "block_date_utc", "block_time")

    @property
    def sandwich_alerts(self) -> Table:
        """Sandwich attacks detected in the streams, tagged with the micro-batch ID."""
        columns = schema(
            market_id=TEXT,
            slot=BIGINT,
            block_time=TIME,
            tx_idx=BIGINT,
            coin=TEXT,
            mev_type=TEXT,
            attacker=TEXT,
            victim=TEXT,
            front_signature=TEXT,
            victim_signature=TEXT,
            back_signature=TEXT,
            batch_id=BIGINT,
            block_date_utc=DATE,
        )
        return self._table("sandwich_alerts", columns, "block_date_utc", "block_time")

    @property
    def token_volume(self) -> Table:
        """Streamed trading volume per coin and sliding window."""
        columns = schema(
            coin=TEXT,
            window_start=TIME,
            window_end=TIME,
            trades=BIGINT,
            buy_lamports=EXACT_DECIMAL,
            sell_lamports=EXACT_DECIMAL,
            batch_id=BIGINT,
            window_date=DATE,
        )
        return self._table("token_volume", columns, "window_date")

    @property
    def wallet_sketches(self) -> Table:
        """One mergeable sketch of distinct trading wallets per coin and date."""
        columns = schema(coin=TEXT, block_date_utc=DATE, sketch=BinaryType())
        return self._table("wallet_sketches", columns, "block_date_utc", "coin")

    def screened(self, source_table: str, columns: StructType) -> Table:
        """Return the validation output for a raw table, partitioned into accepted and rejected."""
        return self._table(f"screened/{source_table}", columns.toNullable(), "verdict")

    def _table(
        self, name: str, columns: StructType, partition: str, *sort_by: str
    ) -> Table:
        return Table(self.spark, self.path(name), columns, partition, sort_by)

    def _keyed(self, name: str, columns: StructType, key: str, time: str) -> KeyedTable:
        table_schema = schema(columns, week=DATE)
        return KeyedTable(
            self.spark,
            self.path(name),
            table_schema,
            "week",
            (key,),
            key=key,
            time=time,
        )

    def _live(
        self,
        name: str,
        columns: StructType,
        key: str,
        time: str,
        aggregates: list[Column],
    ) -> LiveTable:
        changes = Backlog(self.spark, self.path("pending", name), columns)
        return LiveTable(self._keyed(name, columns, key, time), changes, aggregates)
