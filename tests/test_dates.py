from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from repeatscan.dates import as_date, date_range, date_spans, month_dates, utc_today
from repeatscan.functions import utc
from repeatscan.settings import RepeatRule, ReportSettings
from tests.support import parse_utc, collect_tuples


def evaluate(spark, *columns):
    aliased_columns = [column.alias(f"c{i}") for i, column in enumerate(columns)]
    return collect_tuples(spark.range(1), *aliased_columns)[0]


@pytest.mark.parametrize("text", ["2024-02-30", "2023-02-29", "yesterday", ""])
def test_as_date_rejects_invalid_date(text):
    with pytest.raises(ValueError, match="not a date"):
        as_date(text)


def test_as_date_rejects_datetime():
    with pytest.raises(TypeError):
        as_date(datetime(2024, 1, 31, 23))


def test_past_month_includes_all_dates_newest_first():
    days = month_dates(2024, 2, today="2025-02-10")
    assert (len(days), days[0], days[-1]) == (29, date(2024, 2, 29), date(2024, 2, 1))


def test_current_month_dates_end_yesterday():
    assert month_dates(2024, 2, today="2024-02-15") == date_range(
        "2024-02-01", "2024-02-14"
    )
    assert month_dates(2024, 2, today="2024-02-01") == []


def test_dates_are_merged_into_spans():
    days = [date(2024, 1, day) for day in (9, 1, 2, 2, 4)]
    assert [(first.day, last.day) for first, last in date_spans(days)] == [
        (1, 2),
        (4, 4),
        (9, 9),
    ]
    assert [(first.day, last.day) for first, last in date_spans(days, 2)] == [
        (1, 4),
        (9, 9),
    ]


def test_today_defaults_to_utc_date():
    today = utc_today()
    assert month_dates(today.year, today.month) == month_dates(
        today.year, today.month, today
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: RepeatRule(lookback_days=0),
        lambda: RepeatRule(max_gap_days=-1),
        lambda: RepeatRule(person=()),
        lambda: ReportSettings(ties="some"),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_gaps_are_rounded_half_up(spark):
    start = parse_utc("2024-03-09 00:00")
    midpoint = timedelta(days=30, hours=12)
    gaps = [
        timedelta(0),
        timedelta(hours=12),
        midpoint - timedelta(microseconds=1),
        midpoint,
    ]
    days = [utc.days_between(lit(start), lit(start + gap)) for gap in gaps]
    assert evaluate(spark, *days) == (0, 1, 30, 31)


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    monday = lit(parse_utc("2024-04-01 00:30:00.000007"))
    pre_epoch = lit(parse_utc("1969-12-31 23:59"))
    assert evaluate(
        spark,
        utc.utc_date(monday),
        utc.utc_week_start(monday),
        utc.utc_month_start(monday),
        utc.to_utc_timestamp_ntz(monday),
        utc.utc_date(pre_epoch),
    ) == (
        *[date(2024, 4, 1)] * 3,
        datetime(2024, 4, 1, 0, 30, 0, 7),
        date(1969, 12, 31),
    )


def test_last_report_date_is_one_day_earlier_for_midnight_timestamp(spark):
    timestamps = [
        parse_utc("2024-01-01 00:00"),
        parse_utc("2024-01-01 00:00:00.000001"),
    ]
    last_dates = [utc.last_report_date(lit(timestamp), 30) for timestamp in timestamps]
    assert evaluate(spark, *last_dates) == (date(2024, 1, 30), date(2024, 1, 31))
