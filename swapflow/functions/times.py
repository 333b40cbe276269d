"""Time arithmetic on timezone-naive UTC timestamps, and the five-minute batch schedule.

Spark's `date_trunc`, `date_format` and `unix_micros` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers use intervals instead, so results
do not depend on the session or system time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    lit,
    pmod,
    sequence,
    substring_index,
    transform,
)

from swapflow.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SLICE = timedelta(minutes=5)
# Delay from slice start to its run: the slice length plus a five-minute ingestion grace period.
RUN_DELAY = SLICE + timedelta(minutes=5)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and windows."""
    return f"{duration.total_seconds():.6f} seconds"


def timestamp_literal(dt: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def in_period(
    timestamp: ColumnOrName, start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Build `start <= timestamp < end` for Parquet predicate pushdown. None means unbounded."""
    predicate = lit(True)
    if start is not None:
        predicate &= as_column(timestamp) >= timestamp_literal(start)
    if end is not None:
        predicate &= as_column(timestamp) < timestamp_literal(end)
    return predicate


def dates_between(start: datetime, end: datetime) -> list[date]:
    """Return the calendar dates from `start` to `end`, inclusive."""
    return [
        start.date() + days * DAY
        for days in range((end.date() - start.date()).days + 1)
    ]


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole `unit`s from `start` to `end`."""
    return call_function("div", as_column(end) - as_column(start), lit(unit))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return elapsed(start, end, MICROSECOND) / (SECOND // MICROSECOND)


def since_epoch(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole `unit`s from the Unix epoch to `timestamp`."""
    return elapsed(timestamp_literal(EPOCH), timestamp, unit)


def from_epoch(count: ColumnOrName, unit: timedelta) -> Column:
    """Convert a `count` of `unit`s since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + lit(unit) * as_column(count)


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `step`."""
    remainder = pmod(since_epoch(timestamp, MICROSECOND), lit(step // MICROSECOND))
    return as_column(timestamp) - lit(MICROSECOND) * remainder


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round `timestamp` up to a multiple of `step`."""
    return floor_time(as_column(timestamp) + lit(step - MICROSECOND), step)


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timezone-naive timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the start of `day` as a timezone-naive timestamp."""
    return as_column(day).cast("timestamp_ntz")


def day_interval_starts(day: ColumnOrName, step: timedelta) -> Column:
    """Return an array with the start timestamp of each `step`-sized interval in `day`."""
    indices = sequence(lit(0), lit(DAY // step - 1))
    return transform(indices, lambda index: start_of_day(day) + lit(step) * index)


def to_moscow_time(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to Moscow time (GMT+3)."""
    return convert_timezone(lit("UTC"), lit("Europe/Moscow"), as_column(timestamp))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """A time written like `2025-02-14 22:30:59`, fractions cut."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def block_date() -> Column:
    """Return the UTC date of `block_time` as `block_date_utc`, the name used in all tables."""
    return date_of("block_time").alias("block_date_utc")


def date_overlaps_period(
    start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Return true if `block_date_utc` overlaps the period. Supports partition pruning."""
    start_date = start.date() if isinstance(start, datetime) else start
    return in_period(start_of_day("block_date_utc"), start_date, end)


def scheduled_run_time(block_time: ColumnOrName = "block_time") -> Column:
    """Return the scheduled run time of the slice that contains `block_time`."""
    return floor_time(block_time, SLICE) + lit(RUN_DELAY)


def is_late(ingested_at: ColumnOrName = "ingested_at") -> Column:
    """Return true if a row was ingested after the scheduled run time of its slice."""
    return as_column(ingested_at) > scheduled_run_time()
