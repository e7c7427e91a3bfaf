"""Detect how a rerun would change the reports generated on the morning after each date.

Each morning report saw a different snapshot of the history, but all of them are computed in one
job, together with the current reports. A request is exploded into one row per date on which it
could be reported. Rows that see the same patches share one *version* of the request. Each version
is then treated as a separate request, so its facts are computed once for all reports that show it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from repeatscan.functions.utc import HOUR, utc_date
from repeatscan.operators.detection import find_candidate_requests, find_candidates
from repeatscan.operators.facilities import compute_barcode_volumes
from repeatscan.operators.history import (
    PatchHistory,
    parse_patches_for_requests,
    drop_superseded_patches,
)
from repeatscan.operators.lookups import (
    exclude_by_ids,
    join_lookup,
    disable_broadcast,
    filter_by_ids,
)
from repeatscan.plans.report import confirm_repeats, build_patch_facts, join_facts
from repeatscan.session import run_concurrently
from repeatscan.settings import ReportSettings
from repeatscan.sources.tables import Sources
from repeatscan.storage.scratch import materialize

# Report columns that depend on other requests or on patches. The request id determines the rest.
_CHANGEABLE = (
    "barcode_volume",
    "email",
    "tests",
    "statuses",
    "transfer_count",
    "specimen_barcode",
    "specimen_collection_date",
    "raw_panel_code",
    "status",
)

# Longer patch histories are compacted before replication, as they may have a version per morning.
_LONG_HISTORY = 50


def stale_requests(
    sources: Sources,
    request_arrivals: DataFrame,
    patch_arrivals: DataFrame,
    morning_hour: int = 6,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Compare each date's report as of ``morning_hour`` UTC on the next day with the current one.

    Rows without an arrival time are treated as always visible.

    Returns:
        ``report_date`` and ``request_id`` for each request in either report, and its ``change``:
        ``gained``, ``lost``, ``changed``, or null if its rows are the same.
    """

    def get_first_seen_dates(arrivals: DataFrame, key: str) -> DataFrame:
        shifted_arrival = timestamp_micros(
            unix_micros("arrived_at") - morning_hour * HOUR
        )
        return arrivals.toDF(key, "arrived_at").select(
            key, utc_date(shifted_arrival).alias("seen_from")
        )

    rule = settings.rule
    requests = sources.requests.join(
        get_first_seen_dates(request_arrivals, "id"), "id", "left"
    )
    # In a snapshot with fewer requests a gap may grow or disappear, so don't filter on gaps yet.
    any_gap_rule = replace(rule, max_gap_days=rule.lookback_days + 1)
    required_cols = [
        "request_id",
        "first_name",
        "last_name",
        "facility_id",
        "created_at",
        *rule.group,
    ]
    required_cols = list(dict.fromkeys(required_cols))
    eligible = find_candidates(sources.requests, None, any_gap_rule).select(
        *required_cols, "report_date"
    )
    eligible = eligible.join(
        get_first_seen_dates(request_arrivals, "request_id"), "request_id", "left"
    )
    report_date = col("report_date")
    visible_date = when(
        coalesce(col("seen_from") <= report_date, lit(True)), report_date
    )
    # Many steps read this table, so store one row per request instead of one per request and date.
    date_aggs = [
        collect_list(report_date).alias("dates"),
        collect_list(visible_date).alias("mornings"),
    ]
    eligible = materialize(eligible.groupBy(*required_cols).agg(*date_aggs))
    request_dates = eligible.select("request_id", explode("dates").alias("report_date"))
    (dates,) = request_dates.agg(collect_set(report_date)).first()

    def build_candidates() -> DataFrame:
        current = find_candidate_requests(eligible.select(*required_cols), dates, rule)
        visible = eligible.select(
            *required_cols, explode("mornings").alias("morning_of")
        )
        morning_rule = replace(rule, person=(*rule.person, "morning_of"))
        morning = find_candidate_requests(
            visible, dates, morning_rule, only_on="morning_of"
        )
        output_cols = [
            "request_id",
            "facility_id",
            "created_at",
            "searches",
            *morning_rule.group,
        ]
        return morning.unionByName(current, True).select(*dict.fromkeys(output_cols))

    def prepare_patches() -> tuple[DataFrame, DataFrame]:
        first_seen = disable_broadcast(get_first_seen_dates(patch_arrivals, "patch_id"))
        parsed = parse_patches_for_requests(sources.patches, request_dates)
        parsed = materialize(parsed.join(first_seen, "patch_id", "left"))
        # Compaction keeps at least one patch per day, so the days can be collected beforehand.
        history_aggs = [
            count("*").alias("length"),
            collect_set("seen_from").alias("days"),
        ]
        history_stats = materialize(parsed.groupBy("request_id").agg(*history_aggs))
        long_history_ids = materialize(
            history_stats.filter(col("length") > _LONG_HISTORY).select("request_id")
        )
        long_histories = materialize(filter_by_ids(parsed, long_history_ids))
        compacted = materialize(
            drop_superseded_patches(
                long_histories, "seen_from", settings.transfer_endpoint
            )
        )
        return exclude_by_ids(parsed, long_history_ids).unionByName(
            compacted
        ), history_stats.drop("length")

    current_volumes = compute_barcode_volumes(
        sources.requests, dates, rule.lookback_days
    )
    morning_volumes = compute_barcode_volumes(
        requests, dates, rule.lookback_days, "seen_from"
    )
    volumes = current_volumes.withColumn("sign", lit(1)).union(
        morning_volumes.withColumn("sign", lit(-1))
    )
    candidates, patches_and_days = run_concurrently(
        sources.spark, build_candidates, prepare_patches
    )
    versioned = _build_candidate_versions(candidates, *patches_and_days)
    return _diff_signed_rows(
        _build_signed_report_rows(*versioned, volumes, sources, settings)
    )


def summarize_stale_dates(requests: DataFrame) -> DataFrame:
    """Aggregate the output of ``stale_requests`` into request counts for each date with changes."""
    change = col("change")
    return (
        requests.groupBy("report_date")
        .agg(
            count_if(~change.eqNullSafe("gained")).alias("morning_count"),
            count_if(~change.eqNullSafe("lost")).alias("current_count"),
            *(
                count_if(change == c).alias(f"{c}_count")
                for c in ("gained", "lost", "changed")
            ),
        )
        .filter(greatest("gained_count", "lost_count", "changed_count") > 0)
    )


def _build_candidate_versions(
    candidates: DataFrame, patches: DataFrame, patch_days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one candidate per version and each version's patches, keyed by a surrogate id.

    ``until`` is a version's exclusive end date: the next of ``days`` on which another patch becomes
    visible. It is null for the version with all patches, which the current candidates also use.
    Searches have a ``sign`` of 1 for the current report and -1 for a morning report. The surrogate
    id is stored in ``request_id``, and the original request id moves to ``id``.
    """
    valid_until = array_min(F.filter("days", lambda day: day > col("morning_of")))
    sign = when(isnull("morning_of"), 1).otherwise(-1)
    signed_searches = transform(
        "searches", lambda search: search.withField("sign", sign)
    )
    candidates = materialize(
        candidates.join(disable_broadcast(patch_days), "request_id", "left")
        .withColumns({"until": valid_until, "searches": signed_searches})
        .groupBy(*candidates.drop("morning_of", "searches").columns, "until")
        .agg(flatten(collect_list("searches")).alias("searches"))
        .withColumnRenamed("request_id", "id")
        .withColumn("request_id", monotonically_increasing_id())
    )
    versions = candidates.select("id", "until", "request_id")
    patches = patches.withColumnRenamed("request_id", "id")
    patches = join_lookup(patches, disable_broadcast(versions), "id", "inner")
    is_visible = coalesce(col("seen_from") < col("until"), lit(True))
    return candidates, materialize(
        patches.filter(is_visible).drop("id", "seen_from", "until")
    )


def _build_signed_report_rows(
    candidates: DataFrame,
    patches: DataFrame,
    volumes: DataFrame,
    sources: Sources,
    settings: ReportSettings,
) -> DataFrame:
    """Build report rows with a ``sign`` of 1 for current reports and -1 for morning reports."""
    history = PatchHistory(patches)
    signed_rule = replace(settings.rule, person=(*settings.rule.person, "sign"))
    repeats, facts = run_concurrently(
        sources.spark,
        lambda: confirm_repeats(
            candidates, sources.products, history, signed_rule, "id", "sign"
        ),
        lambda: build_patch_facts(history, sources.users, settings),
    )
    report_rows = join_lookup(
        repeats, disable_broadcast(volumes), ["facility_id", "report_date", "sign"]
    )
    column_overrides = {"request_id": col("id"), "copies": col("copies") * col("sign")}
    return join_facts(report_rows, facts).withColumns(column_overrides)


def _diff_signed_rows(signed_rows: DataFrame) -> DataFrame:
    """Classify changes. Morning rows have negative ``copies``, so unchanged rows sum to zero."""
    copies = col("copies")
    row_diffs = signed_rows.groupBy("report_date", "request_id", *_CHANGEABLE).agg(
        bool_or(copies < 0).alias("then"),
        bool_or(copies > 0).alias("now"),
        (F.sum(copies) != 0).alias("differs"),
    )
    change = (
        when(~bool_or("then"), "gained")
        .when(~bool_or("now"), "lost")
        .when(bool_or("differs"), "changed")
    )
    return row_diffs.groupBy("report_date", "request_id").agg(change.alias("change"))
