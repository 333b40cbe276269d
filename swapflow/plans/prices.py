"""Parse raw price pages into one SOL/USDT price per minute.

A valid page is a complete JSON array. A bar is an element that is itself an array of twelve values,
the first an integer: the open time in epoch milliseconds. Numbers may be quoted or unquoted.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from swapflow.functions.columns import max_row_aggregates
from swapflow.functions.parsing import (
    get_field,
    is_object,
    items,
    parse_strict_json,
    parse_finite,
    parse_integer,
    scalar_text,
)
from swapflow.functions.times import EPOCH, MILLISECOND, MINUTE, floor_time, from_epoch
from swapflow.operators.lookup import Dimension

BAR_LENGTH = 12
_CALENDAR_MS = [
    (limit - EPOCH) // MILLISECOND for limit in (datetime.min, datetime.max)
]


def _parse_time(text: Column) -> Column:
    milliseconds = parse_integer(text)
    return when(
        milliseconds.between(*_CALENDAR_MS), from_epoch(milliseconds, MILLISECOND)
    )


# Bar fields in the exchange's order, mapped to their parsers. The twelfth field is unused.
_BAR_FIELDS = {
    "open_time": _parse_time,
    "open_price": parse_finite,
    "high_price": parse_finite,
    "low_price": parse_finite,
    "close_price": parse_finite,
    "volume": parse_finite,
    "close_time": _parse_time,
    "quote_volume": parse_finite,
    "trade_count": parse_integer,
    "taker_base_volume": parse_finite,
    "taker_quote_volume": parse_finite,
}


def _with_elements(price_pages: DataFrame) -> DataFrame:
    """Add the parsed JSON `document` and its `elements`, which are null for invalid pages.

    Each element becomes an array of its values, or null if it is not a JSON array.
    """
    # Pages compress so well that, without repartitioning, one task would parse too many of them.
    num_partitions = price_pages.sparkSession.sparkContext.defaultParallelism
    return (
        price_pages.repartition(num_partitions, "page_id")
        .withColumn("document", parse_strict_json("body"))
        .withColumn("elements", transform(items(col("document")), items))
    )


def _is_bar(element: Column) -> Column:
    open_time = parse_integer(scalar_text(get(element, 0)))
    return array_size(element).eqNullSafe(BAR_LENGTH) & open_time.isNotNull()


def _explode_bars(price_pages: DataFrame, fields: Collection[str]) -> DataFrame:
    element = col("element")
    raw_values = {
        name: scalar_text(get(element, i)) for i, name in enumerate(_BAR_FIELDS)
    }
    parsed_values = [_BAR_FIELDS[name](col(name)).alias(name) for name in fields]
    return (
        _with_elements(price_pages)
        # A non-outer posexplode would make Spark infer a filter that parses each page again.
        .select(
            "page_id",
            "fetched_at",
            posexplode_outer("elements").alias("place", "element"),
        )
        .where(_is_bar(element))
        .withColumns({name: raw_values[name] for name in fields})
        .select(
            "page_id",
            "fetched_at",
            (col("place") + 1).alias("bar_index"),
            *parsed_values
        )
    )


def parse_bars(price_pages: DataFrame) -> DataFrame:
    """Parse the bars of all valid pages into typed columns. Unparseable values become null."""
    return _explode_bars(price_pages, _BAR_FIELDS).drop("fetched_at")


def extract_quotes(price_pages: DataFrame) -> DataFrame:
    """Return one quote per bar: its minute, close price and source metadata."""
    return (
        _explode_bars(price_pages, ["open_time", "close_price"])
        .where(col("open_time").isNotNull())
        .select(
            floor_time("open_time", MINUTE).alias("minute_utc"),
            col("close_price").alias("sol_price"),
            "page_id",
            "fetched_at",
            "bar_index",
        )
    )


def latest_quote_aggregates() -> list[Column]:
    """Return aggregates that select the most recently fetched quote for a minute.

    The last bar of a fetch is usually incomplete, so a later fetch always takes precedence, even if
    its close price is unparseable.
    """
    return max_row_aggregates("fetched_at", "page_id", "bar_index", "sol_price")


def latest_quotes(price_pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest quote per minute, plus any `extra_aggs` over that minute's quotes."""
    return (
        extract_quotes(price_pages)
        .groupBy("minute_utc")
        .agg(*latest_quote_aggregates(), *extra_aggs)
    )


def minute_prices(price_pages: DataFrame) -> DataFrame:
    """Return `minute_utc` and `sol_price` for every minute with a non-null price."""
    return latest_quotes(price_pages).select("minute_utc", "sol_price").dropna()


def price_lookup(prices: DataFrame) -> Dimension:
    """Build a `sol_price` lookup keyed by `minute_utc`."""
    return Dimension(prices.select("minute_utc", "sol_price"), "minute_utc")


def with_sol_price(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the `sol_price` for the minute containing `block_time`, or null if there is none.

    The price is that minute's close, so it looks ahead of the row by up to a minute.
    """
    keyed = df.withColumn("minute_utc", floor_time("block_time", MINUTE))
    return price_lookup(prices).attach_to(keyed).drop("minute_utc")


def find_invalid_pages(price_pages: DataFrame) -> DataFrame:
    """Return the pages that are invalid or contain invalid bars, each with a reason and its body.

    The reason is `empty`, `error` (the exchange returned an error object), `malformed` or
    `bad_bars`. The valid bars of a `bad_bars` page are still used.
    """
    body = coalesce("body", lit(""))
    document = col("document")
    bad_bar_count = array_size(F.filter("elements", lambda element: ~_is_bar(element)))
    reason = (
        when(~body.rlike(r"\S"), "empty")
        .when(is_object(document), "error")
        .when(col("elements").isNull(), "malformed")
        .when(col("bad_bars") > 0, "bad_bars")
    )
    validation_result = struct(
        reason.alias("reason"),
        parse_integer(scalar_text(get_field(document, "code"))).alias("error_code"),
        scalar_text(get_field(document, "msg")).alias("error_message"),
        "bad_bars",
    )
    return (
        _with_elements(price_pages)
        .withColumn("bad_bars", coalesce(bad_bar_count, lit(0)).cast("bigint"))
        # `inline` blocks predicate pushdown, which would repeat the JSON parse for each reference.
        .select("page_id", "fetched_at", inline(array(validation_result)), "body")
        .where(col("reason").isNotNull())
    )
