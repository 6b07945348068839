"""Arithmetic on wall-clock times and trade dates.

Nothing here passes through a zoned timestamp, so results depend neither on the session's time
zone nor on daylight saving.
"""

from collections.abc import Iterable
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tapeline.schema import TIME

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The regular trading session, in seconds after midnight.
SESSION_OPEN = 9 * HOUR + 30 * MINUTE
SESSION_CLOSE = 16 * HOUR
SHORTLY_AFTER_CLOSE = SESSION_CLOSE + 15 * MINUTE

# Seconds are counted from here, so they are never negative and truncation is a floor.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def duration(seconds: Column | int) -> Column:
    """An interval of a whole number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def time_bucket_index(time: Column | str, seconds: int = 1) -> Column:
    """The number of the clock interval, ``seconds`` long, in which ``time`` lies."""
    elapsed = (_to_column(time) - expr(_ORIGIN)).cast("long")
    return elapsed if seconds == 1 else call_function("div", elapsed, lit(seconds))


def time_bucket_start(index: Column | str, seconds: int = 1) -> Column:
    """The start of the interval that :func:`clock_index` numbers ``index``."""
    return expr(_ORIGIN) + duration(_to_column(index) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in microseconds."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def parse_trade_date(trade_dt: Column | str = "trade_dt") -> Column:
    """``trade_dt`` as a date if it is a real one written exactly ``yyyy-MM-dd``, else null."""
    text = _to_column(trade_dt)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def shift_date(days: int, trade_dt: Column | str = "trade_dt") -> Column:
    """The trade date ``days`` calendar days later; null unless ``trade_dt`` is a real date."""
    return date_add(parse_trade_date(trade_dt), days).cast("string")


def shift_dates(dates: Iterable[str], days: int) -> list[str]:
    """The real ones of some trade dates, moved by ``days``, in order."""
    moved = set()
    for text in dates:
        with suppress(ValueError, OverflowError):
            day = date.fromisoformat(text)
            if day.isoformat() == text:
                moved.add((day + timedelta(days)).isoformat())
    return sorted(moved)


def time_on_trade_date(seconds: Column | int) -> Column:
    """The time ``seconds`` after midnight on the row's trade date; null without a real date."""
    return parse_trade_date().cast(TIME) + duration(seconds)


def falls_on_trade_date() -> Column:
    """Whether the row's event time lies on its trade date; null if either is unknown."""
    return col("event_tm").cast("date") == parse_trade_date()


def time_of_day(time: Column | str) -> Column:
    """The interval from its own day's midnight to ``time``."""
    return _to_column(time) - _to_column(time).cast("date").cast(TIME)


def session_elapsed_micros(time: Column | str) -> Column:
    """Microseconds of its own day's session that have passed at ``time``; all of them for null."""
    since_midnight = micros_between(_to_column(time).cast("date").cast(TIME), time)
    until_close = least(since_midnight, lit(SESSION_CLOSE * MICROS_PER_SECOND))
    return greatest(until_close - SESSION_OPEN * MICROS_PER_SECOND, lit(0))
