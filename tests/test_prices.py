"""Tests for parsing and loading price pages. All response bodies, including malformed ones, are synthetic."""

import json
import os
from datetime import timezone

from swapflow.audits import queries as audits
from swapflow.jobs.prices import load_prices
from swapflow.markets.queries import trade_value_asof
from swapflow.plans.prices import find_invalid_pages, minute_prices
from swapflow.plans.queries import price_bars_parse
from swapflow.sources.tables import read_page_files, read_price_pages
from tests.support.compare import data_files, values
from tests.support.rows import NOON, at, make_bar, page, make_trade


def test_bar_index_is_preserved_and_unparseable_values_become_null(spark, source_of):
    valid_bar = make_bar(NOON)
    invalid_bars = [
        valid_bar[:11],
        [*valid_bar, 0],
        [None, *valid_bar[1:]],
        json.dumps(valid_bar),
        {},
    ]
    closes = [150, "150.5", "bad", "NaN", "1e999", "2d", None]
    body = [
        *invalid_bars,
        *[make_bar(NOON, close) for close in closes],
        [str(valid_bar[0]), *valid_bar[1:11], None],
    ]
    bars = price_bars_parse(spark, source_of(price_pages=[page(1, body)]))
    expected = enumerate(
        [150, 150.5, None, None, None, None, None, 100], len(invalid_bars) + 1
    )
    assert values(bars, "bar_index", "close_price") == list(expected)


def test_invalid_pages_are_classified_by_reject_reason(spark, source_of):
    valid_body = json.dumps([make_bar(NOON)])
    reason_by_body = {
        None: "empty",
        " \n": "empty",
        '{"code": -7, "msg": "\\u00abwait\\u00bb"}': "error",
        "<html>": "malformed",
        valid_body[:-1]: "malformed",
        f"{valid_body} and more": "malformed",
        f"{valid_body}, {valid_body}": "malformed",
        f'{valid_body},"end of document"': "malformed",
        f'{valid_body},"end of document"]': "malformed",
        valid_body.replace('"', "'"): "malformed",
        "[[1], 2]": "bad_bars",
    }
    pages = [
        page(page_id, body)
        for page_id, body in enumerate([*reason_by_body, "[]", valid_body])
    ]
    invalid_pages = find_invalid_pages(
        read_price_pages(spark, source_of(price_pages=pages))
    ).collect()
    assert {row.body: row.reason for row in invalid_pages} == reason_by_body
    assert {
        (row.error_code, row.error_message, row.bad_bars) for row in invalid_pages
    } == {
        (None, None, 0),
        (-7, "«wait»", 0),
        (None, None, 2),
    }


def test_duplicate_json_keys_do_not_break_page_or_error_parsing(spark, source_of):
    duplicate_key_json = '{"code": 5, "msg": {"why": "nested"}, "key": 1, "key": 2}'
    bodies = [
        f"[{json.dumps(make_bar(NOON))}, {duplicate_key_json}]",
        duplicate_key_json,
    ]
    pages = read_price_pages(
        spark, source_of(price_pages=list(map(page, range(2), bodies)))
    )
    assert minute_prices(pages).collect() == [(NOON, 100)]
    errors = values(find_invalid_pages(pages), "reason", "error_code", "error_message")
    assert errors == [("bad_bars", None, None), ("error", 5, None)]


def test_integer_fields_reject_quoted_and_unquoted_decimals(spark, source_of):
    valid_bar = make_bar(NOON)
    body = [
        *[
            [open_time, *valid_bar[1:]]
            for open_time in (float(valid_bar[0]), f"{valid_bar[0]}.0")
        ],
        *[[*valid_bar[:8], count, *valid_bar[9:]] for count in (7.0, "7.0", 7, "7")],
    ]
    bars = price_bars_parse(spark, source_of(price_pages=[page(1, body)]))
    assert values(bars, "bar_index", "trade_count") == [
        (3, None),
        (4, None),
        (5, 7),
        (6, 7),
    ]


def test_load_prices_keeps_latest_fetch_regardless_of_load_order(
    spark, source_of, warehouse
):
    newer = [
        page(1, [make_bar(NOON, "101"), make_bar(at(minutes=1), None)], at(hours=1)),
        page(3, ""),
    ]
    older = [page(2, [make_bar(at(minutes=minute), "99") for minute in range(3)])]
    for pages in (newer, older):
        load_prices(read_price_pages(spark, source_of(price_pages=pages)), warehouse)
    stored = values(warehouse.prices.read(), "minute_utc", "sol_price", "page_id")
    assert stored == [(NOON, 101, 1), (at(minutes=1), None, 1), (at(minutes=2), 99, 2)]

    files = data_files(warehouse.prices.path)
    load_prices(
        read_price_pages(spark, source_of(price_pages=older + newer)), warehouse
    )
    assert data_files(warehouse.prices.path) == files
    assert values(warehouse.price_rejects.read(), "page_id") == [3]


def test_page_files_are_ordered_by_modification_time(spark, tmp_path):
    for name, close, modified_at in (
        ("a.json", "101", at(hours=2)),
        ("b.json", "99", at(hours=1)),
    ):
        (tmp_path / name).write_text(json.dumps([make_bar(NOON, close)], indent=1))
        os.utime(
            tmp_path / name, (0, modified_at.replace(tzinfo=timezone.utc).timestamp())
        )
    pages = read_page_files(spark, str(tmp_path))
    assert values(pages, "fetched_at") == [at(hours=1), at(hours=2)]
    assert minute_prices(pages).collect() == [(NOON, 101)]


def test_price_gaps_and_refetch_plan_cover_trading_days(spark, source_of):
    first_page = [make_bar(at(hours=-12, minutes=minute)) for minute in range(1000)]
    trades = [
        make_trade(),
        make_trade(block_time=at(days=1)),
        make_trade(block_time=at(days=3)),
    ]
    source = source_of(trades=trades, price_pages=[page(1, first_page)])
    assert values(
        audits.price_gap_impact(spark, source), "gap_start", "minutes", "trades"
    ) == [
        (at(hours=4, minutes=40), 440 + 1440, 1),
        (at(days=2, hours=12), 1440, 1),
    ]
    plan = values(
        audits.price_page_plan(spark, source), "start_ms", "minutes_wanted", "refetch"
    )
    assert [request[1:] for request in plan[:3]] == [
        (1000, False),
        (440, True),
        (1000, True),
    ]


def test_asof_price_is_valid_for_one_hour_after_bar_close(spark, source_of):
    seconds = [59, 60, 3659, 3660]
    trades = [make_trade(block_time=at(seconds=second)) for second in seconds]
    priced_trades = trade_value_asof(
        spark, source_of(trades=trades, price_pages=[page(1, [make_bar(NOON)])])
    )
    sorted_rows = values(priced_trades, "block_time", "usdt_amount")
    assert [amount for _, amount in sorted_rows] == [None, 100, 100, None]
