"""Helpers for parsing report dates and building date ranges."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

DateLike = date | str


def as_date(value: DateLike) -> date:
    """Coerce a date or ISO string to a date. Invalid dates like 2024-02-30 raise ``ValueError``."""
    if isinstance(value, datetime):
        raise TypeError(f"expected a date without a time of day, not {value!r}")
    if isinstance(value, date):
        return value
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date: {error}") from error


def normalize_dates(values: Iterable[DateLike]) -> list[date]:
    """Return the distinct dates in ``values``, newest first."""
    return sorted({as_date(value) for value in values}, reverse=True)


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def date_range(start: DateLike, end: DateLike) -> list[date]:
    """Return the inclusive date range, newest first; empty if ``end`` is before ``start``."""
    start, end = as_date(start), as_date(end)
    return [end - timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_spans(dates: Iterable[date], max_step: int = 1) -> list[tuple[date, date]]:
    """Merge dates at most ``max_step`` days apart into inclusive ``(start, end)`` ranges."""
    spans: list[tuple[date, date]] = []
    for day in sorted(dates):
        extends_span = spans and (day - spans[-1][1]).days <= max_step
        spans.append((spans.pop()[0] if extends_span else day, day))
    return spans


def month_dates(year: int, month: int, today: DateLike | None = None) -> list[date]:
    """Return a month's report dates, newest first. The current month stops before ``today``."""
    today = utc_today() if today is None else as_date(today)
    start = date(year, month, 1)
    if start == today.replace(day=1):
        return date_range(start, today - timedelta(days=1))
    return date_range(start, start.replace(day=calendar.monthrange(year, month)[1]))
