"""Detect repeat requests for one, several or all report dates in a single job.

The first pass uses only the requests. For report date D it groups the lookback window by person
and product, drops requests whose gap from the previous request exceeds the maximum, and keeps
groups that still have at least two requests and had one on D. These are the *candidates*.

The second pass regroups the candidates by person and *product key*, which for panel products
includes the tests from the patch history, and applies the same two conditions again. Only the
patches of candidates are ever parsed.

Normal-sized groups complete the first pass in one shuffle. To avoid skew, a large group is never
shuffled to a single task: its requests are pre-aggregated per half day, the same steps run on
those aggregates (a few rows per day), and the result is joined back.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    date_diff,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from repeatscan.dates import DateLike, as_date, normalize_dates
from repeatscan.functions.documents import TESTS
from repeatscan.functions.utc import (
    DAY,
    days_between,
    floor_divide,
    is_in_lookback,
    is_in_dates,
    last_report_date,
    utc_date,
)
from repeatscan.operators.history import PatchHistory, parse_patches_for_requests
from repeatscan.operators.lookups import join_lookup, disable_broadcast, filter_by_ids
from repeatscan.operators.persons import filter_named_requests, exclude_names
from repeatscan.operators.windows import GroupWindows, group_count, group_max
from repeatscan.settings import RepeatRule, check_search_range
from repeatscan.storage.scratch import materialize

# A search is one combination of report date, lookback and maximum gap.
SEARCH_KEY_COLUMNS = ("report_date", "lookback_days", "max_gap_days")

REPEAT_COLUMNS = (
    "report_date",
    "request_id",
    "product_id",
    "created_at",
    "product_key",
    "group_size",
    "last_created_at",
)

_PERIODS_PER_DAY = 3


def filter_lookback_requests(
    requests: DataFrame, dates: Sequence[date] | None, lookback_days: int
) -> DataFrame:
    """Return the named requests in any date's lookback window, or all if ``dates`` is ``None``.

    If the table has the UTC ``created_date`` column that ``SourceStore`` partitions by, the other
    partitions are pruned.
    """
    named_requests = filter_named_requests(requests)
    if dates is None:
        return named_requests
    if "created_date" in named_requests.columns:
        partition_dates = {
            day - timedelta(offset)
            for day in dates
            for offset in range(lookback_days + 1)
        }
        named_requests = named_requests.filter(
            is_in_dates(col("created_date"), partition_dates)
        )
    return named_requests.filter(
        is_in_lookback(col("created_at"), dates, lookback_days)
    )


def _period_index() -> Column:
    """Return the period index, with three periods per day: exact midnight, morning and afternoon.

    Requests in one period fall in the same lookback windows and are less than half a day apart,
    so only the first request (the *opener* in column names) can have a gap of a day or more.
    """
    micros = unix_micros("created_at")
    time_of_day = pmod(micros, lit(DAY))
    period_of_day = (
        when(time_of_day == 0, 0).when(time_of_day < DAY // 2, 1).otherwise(2)
    )
    return floor_divide(micros, DAY) * _PERIODS_PER_DAY + period_of_day


def _aggregate_by_period(requests: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate by group and period, with the first request and the prior period's latest time."""
    first_request = F.min(struct("created_at", "request_id"))
    ordered_window = Window.partitionBy(*group_keys).orderBy("period")
    return (
        requests.groupBy(*group_keys, "period")
        .agg(
            count("*").alias("period_size"),
            first_request["request_id"].alias("opener_id"),
            first_request["created_at"].alias("opened_at"),
            F.max("created_at").alias("newest_at"),
        )
        .withColumn("previous_at", lag("newest_at").over(ordered_window))
    )


def _as_single_request_periods(
    requests: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add the columns of ``_aggregate_by_period``, treating each request as its own period."""
    created_at = col("created_at")
    ordered_window = Window.partitionBy(*group_keys).orderBy("created_at", "request_id")
    return requests.withColumns(
        {
            "period_size": lit(1),
            "opened_at": created_at,
            "newest_at": created_at,
            "previous_at": lag(created_at).over(ordered_window),
        }
    )


def _first_request_gap_days() -> Column:
    return zeroifnull(days_between("previous_at", "opened_at"))


def _with_group_totals(periods: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each group's in-range request count and its latest timestamp across all requests."""
    group_window = Window.partitionBy(*group_keys)
    in_range_count = col("period_size") - col("opener_dropped").cast("int")
    return periods.withColumns(
        {
            "group_size": F.sum(in_range_count).over(group_window),
            "last_created_at": F.max("newest_at").over(group_window),
        }
    )


def compute_lookback_gaps(
    requests: DataFrame, report_date: DateLike, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Return each named request in one lookback window with the metrics used by the first pass."""
    lookback_requests = filter_lookback_requests(
        requests, [as_date(report_date)], rule.lookback_days
    )
    lookback_requests = exclude_names(
        lookback_requests, rule.placeholder_names
    ).withColumn("period", _period_index())
    periods = _aggregate_by_period(lookback_requests, rule.group)
    periods = periods.withColumn(
        "opener_dropped", _first_request_gap_days() > rule.max_gap_days
    )
    periods = _with_group_totals(periods, rule.group)
    gap_days = when(
        col("request_id") == col("opener_id"), _first_request_gap_days()
    ).otherwise(0)
    return join_lookup(
        lookback_requests, periods, [*rule.group, "period"], "inner", nulls_match=True
    ).select(
        "request_id",
        "created_at",
        gap_days.alias("gap_days"),
        (gap_days <= rule.max_gap_days).alias("in_range"),
        col("group_size").alias("in_range_count"),
        "last_created_at",
    )


def _match_periods_to_searches(
    periods: DataFrame,
    group_keys: Sequence[str],
    dates: Sequence[date] | None,
    ranges: Sequence[tuple[int, int]],
    only_on: str | None,
) -> DataFrame:
    """Pair each period with every search that covers it and finds at least two group requests.

    A group can only be reported on a date on which it has a request. Each period is therefore
    paired only with its own group's request dates that fall within one lookback after it.
    """
    max_lookback = max(lookback for lookback, _ in ranges)
    group_window = Window.partitionBy(*group_keys)
    period_date = utc_date("newest_at")
    eligible_date = (
        period_date
        if dates is None
        else when(is_in_dates(period_date, dates), period_date)
    )
    if only_on is not None:
        eligible_date = when(period_date == col(only_on), eligible_date)
    group_aggregates = {
        "has_company": F.sum("period_size").over(group_window) > 1,
        "group_days": collect_set(eligible_date).over(group_window),
    }
    report_dates = F.filter(
        "group_days",
        lambda group_day: date_diff(group_day, "day").between(0, max_lookback),
    )
    range_structs = [
        struct(lit(lookback).alias("lookback_days"), lit(gap).alias("max_gap_days"))
        for lookback, gap in ranges
    ]

    def is_in_search_window(timestamp_column: str) -> Column:
        return col("report_date") <= last_report_date(
            timestamp_column, col("lookback_days")
        )

    # A gap only counts if the previous request is also in the lookback window.
    exceeds_max_gap = (
        _first_request_gap_days() > col("max_gap_days")
    ) & is_in_search_window("previous_at")
    period_searches = (
        periods.withColumns({**group_aggregates, "day": period_date})
        .filter("has_company")
        .withColumn("report_date", explode(report_dates))
        .select("*", inline(array(*range_structs)))
        .filter(is_in_search_window("newest_at"))
        .withColumn("opener_dropped", exceeds_max_gap)
    )
    return _with_group_totals(
        period_searches, [*group_keys, *SEARCH_KEY_COLUMNS]
    ).filter(col("group_size") > 1)


def find_candidate_requests(
    requests: DataFrame,
    dates: Iterable[DateLike] | None = None,
    rule: RepeatRule = RepeatRule(),
    ranges: Sequence[tuple[int, int]] | None = None,
    details: Sequence[str] = (),
    prefilter: bool = False,
    only_on: str | None = None,
) -> DataFrame:
    """Run the first pass, returning one row per candidate request across all report dates.

    Args:
        dates: The report dates, or ``None`` for every date in the history.
        ranges: (lookback, maximum gap) pairs to search at once, overriding the rule's.
        details: Extra fields to include per search: any of ``group_size`` and ``last_created_at``.
        prefilter: Evaluate all groups on pre-aggregated counts, and filter out other requests at
            the scan before joining the result back. Useful for wide rows and few dates.
        only_on: One of the rule's person columns that holds the only date to search for a group.

    Returns:
        The columns of ``filter_named_requests`` and the array ``searches``, with the fields of
        ``SEARCH_KEY_COLUMNS`` for every search in which the request is a candidate.
    """
    dates = None if dates is None else normalize_dates(dates)
    ranges = sorted(
        set(map(tuple, ranges or [(rule.lookback_days, rule.max_gap_days)]))
    )
    for lookback_days, max_gap_days in ranges:
        check_search_range(lookback_days, max_gap_days)
    lookback_requests = filter_lookback_requests(
        requests, dates, max(lookback for lookback, _ in ranges)
    )
    lookback_requests = exclude_names(lookback_requests, rule.placeholder_names)
    group_keys = rule.group
    search = struct(*SEARCH_KEY_COLUMNS, *details)
    first_request_searches = collect_list(when(~col("opener_dropped"), search))

    def search_by_request(df: DataFrame) -> DataFrame:
        request_searches = _match_periods_to_searches(
            _as_single_request_periods(df, group_keys),
            group_keys,
            dates,
            ranges,
            only_on,
        )
        request_keys = [*group_keys, "request_id"]
        passthrough_columns = [
            first(name).alias(name) for name in df.columns if name not in request_keys
        ]
        return request_searches.groupBy(*request_keys).agg(
            first_request_searches.alias("searches"), *passthrough_columns
        )

    def search_by_period(df: DataFrame) -> DataFrame:
        df = df.withColumn("period", _period_index())
        period_searches = (
            _match_periods_to_searches(
                _aggregate_by_period(df, group_keys), group_keys, dates, ranges, only_on
            )
            .groupBy(*group_keys, "period", "opener_id")
            .agg(
                collect_list(search).alias("searches"),
                first_request_searches.alias("opener_searches"),
            )
        )
        return _join_period_searches(
            df, period_searches, [*group_keys, "period"], prefilter
        )

    if prefilter:
        candidates = search_by_period(lookback_requests)
    elif (
        windows := GroupWindows(lookback_requests, group_keys, ["request_id"])
    ).is_sliced:
        is_large = windows.is_large()
        candidates = search_by_request(lookback_requests.filter(~is_large)).unionByName(
            search_by_period(lookback_requests.filter(is_large))
        )
    else:
        candidates = search_by_request(lookback_requests)
    return candidates.select(*lookback_requests.columns, "searches").filter(
        size("searches") > 0
    )


def _join_period_searches(
    requests: DataFrame,
    period_searches: DataFrame,
    join_keys: list[str],
    prefilter: bool,
) -> DataFrame:
    """Join each request to the searches of its period."""
    if prefilter:
        period_searches = materialize(period_searches)
        key_hash = xxhash64(*join_keys).alias("cell")
        requests = filter_by_ids(
            requests.select("*", key_hash), period_searches.select(key_hash)
        ).drop("cell")
        period_searches = disable_broadcast(period_searches)
    is_first_request = col("request_id") == col("opener_id")
    searches = when(is_first_request, col("opener_searches")).otherwise(col("searches"))
    joined = join_lookup(
        requests, period_searches, join_keys, "inner", nulls_match=True
    )
    return joined.select(*requests.drop("period").columns, searches.alias("searches"))


def _explode_searches(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", inline("searches")).drop("searches")


def find_candidates(
    requests: DataFrame,
    dates: Iterable[DateLike] | None = None,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Return one row per report date and candidate, with ``group_size`` and ``last_created_at``.

    ``last_created_at`` is computed before the maximum gap filter, and ``group_size`` after it.
    """
    details = ["group_size", "last_created_at"]
    return _explode_searches(
        find_candidate_requests(requests, dates, rule, details=details)
    )


def regroup_candidates(
    candidates: DataFrame,
    products: DataFrame,
    test_lists: DataFrame,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Run the second pass, assigning each candidate its final group and any rejection reason.

    Args:
        candidates: The materialized output of ``find_candidate_requests``.
        test_lists: The output of ``PatchHistory.test_lists``, at least for panel candidates.

    Returns:
        One row per search and candidate, with its test lists, ``product_name``, ``product_key``,
        the final group's ``group_size`` and ``last_created_at``, and ``rejection``:
        ``unknown_product``, ``alone``, ``not_on_date``, or null for a repeat.
    """
    product_lookup = products.select(
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        col("slug").eqNullSafe(rule.refined_slug).alias("is_refined"),
    )
    product_name = col("product_name")
    product_key = when(col("is_refined"), concat(product_name, "tests")).otherwise(
        product_name
    )
    with_product_key = (
        join_lookup(candidates, product_lookup, "product_id")
        .join(disable_broadcast(test_lists), "request_id", "left")
        .withColumns({"product_key": product_key, "is_known": isnotnull("is_refined")})
    )
    regrouped = GroupWindows(
        _explode_searches(candidates),
        [*rule.person, *SEARCH_KEY_COLUMNS],
        ["request_id"],
    ).add(
        _explode_searches(with_product_key),
        within=["is_known", "product_key"],
        group_size=group_count(),
        last_created_at=group_max(col("created_at")),
    )
    rejection_reason = (
        when(~col("is_known"), "unknown_product")
        .when(col("group_size") < 2, "alone")
        .when(utc_date("last_created_at") != col("report_date"), "not_on_date")
    )
    return regrouped.withColumn("rejection", rejection_reason).drop(
        "is_known", "is_refined"
    )


def is_repeat() -> Column:
    """Check whether a regrouped candidate passed the second pass."""
    return isnull("rejection")


def find_and_regroup_candidates(
    requests: DataFrame,
    patches: DataFrame,
    products: DataFrame,
    dates: Iterable[DateLike] | None = None,
    rule: RepeatRule = RepeatRule(),
    *,
    ranges: Sequence[tuple[int, int]] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find and regroup the candidates. ``keep`` lists extra request columns to pass through."""
    selected_columns = dict.fromkeys(
        ["request_id", *rule.group, "created_at", "searches", *keep]
    )
    candidates = materialize(
        find_candidate_requests(requests, dates, rule, ranges).select(*selected_columns)
    )
    panel_products = products.filter(col("slug") == rule.refined_slug)
    panel_candidates = join_lookup(
        candidates,
        panel_products.select(col("id").alias("product_id")),
        "product_id",
        "left_semi",
    )
    history = PatchHistory(parse_patches_for_requests(patches, panel_candidates, TESTS))
    return regroup_candidates(candidates, products, history.test_lists(), rule)


def find_repeats(
    requests: DataFrame,
    patches: DataFrame,
    products: DataFrame,
    dates: Iterable[DateLike] | None = None,
    rule: RepeatRule = RepeatRule(),
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per report date and repeat request, with ``REPEAT_COLUMNS`` plus ``keep``."""
    regrouped = find_and_regroup_candidates(
        requests, patches, products, dates, rule, keep=keep
    )
    return regrouped.filter(is_repeat()).select(
        *dict.fromkeys([*REPEAT_COLUMNS, *keep])
    )
