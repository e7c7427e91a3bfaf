"""UTC dates and durations, computed from epoch microseconds to ignore the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from repeatscan.dates import date_spans

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _micros_to_date(micros: Column) -> Column:
    return date_from_unix_date(floor_divide(micros, DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_date(unix_micros(ts))


def utc_month_start(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_week_start(ts: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(ts), "week")


def to_utc_timestamp_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    elapsed = expr("INTERVAL 1 MICROSECOND") * unix_micros(ts)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def utc_day_start(day: date, offset_days: int = 0) -> Column:
    """Return midnight UTC on a date, as a constant that can be pushed down to the Parquet scan."""
    return timestamp_micros(lit(((day - _EPOCH).days + offset_days) * DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps, rounded down."""
    return floor_divide(micros_between(start, end), SECOND)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour days between two timestamps, rounded half up."""
    return floor_divide(micros_between(start, end) + DAY // 2, DAY).cast("int")


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, as Spark traverses expressions recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``, using range predicates for consecutive dates."""
    return _any_of([day.between(start, end) for start, end in date_spans(dates)])


def is_in_lookback(ts: Column, dates: Iterable[date], lookback_days: int) -> Column:
    """Check whether a timestamp falls in the lookback window of any report date."""
    return _any_of(
        [
            (ts > utc_day_start(start, -lookback_days)) & (ts < utc_day_start(end, 1))
            for start, end in date_spans(dates, max_step=lookback_days)
        ]
    )


def is_near_dates(ts: Column, dates: Iterable[date], days: int) -> Column:
    """Check whether a timestamp's UTC date is within ``days`` days of any of the dates."""
    return _any_of(
        [
            (ts >= utc_day_start(start, -days)) & (ts < utc_day_start(end, days + 1))
            for start, end in date_spans(dates, max_step=2 * days + 1)
        ]
    )


def last_report_date(ts: Column | str, lookback_days: Column | int) -> Column:
    """Return the last report date whose lookback window contains the timestamp.

    The window's lower bound is exclusive, so a timestamp at exactly midnight drops out one day
    earlier than other timestamps on the same date.
    """
    return date_add(_micros_to_date(unix_micros(ts) - 1), lookback_days)
