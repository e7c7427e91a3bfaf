"""Parse patches and derive each request's state from its patch history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    rank,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from repeatscan.functions.aggregates import join_non_null
from repeatscan.functions.documents import (
    JSON_FIELDS,
    STATE_FIELDS,
    STATUS,
    TESTS,
    JsonField,
    document_state,
    may_contain_fields,
    with_parsed_document,
)
from repeatscan.operators.lookups import join_lookup, filter_by_ids
from repeatscan.operators.windows import (
    GroupWindows,
    earlier_sum,
    group_max,
    group_min,
    later_sum,
    nearest_earlier,
    nearest_later,
)
from repeatscan.settings import TRANSFER_ENDPOINT, TiePolicy
from repeatscan.storage.scratch import materialize


def parse_patches(patches: DataFrame, *fields: JsonField) -> DataFrame:
    """Add ``doc_state`` and a typed column per JSON field, and rename ``id`` to ``patch_id``.

    If ``fields`` are given, only patches containing at least one of them are kept. Most other
    patches are filtered out before parsing.
    """
    if fields:
        has_any_field = reduce(or_, (field.is_present() for field in fields))
        documents = with_parsed_document(
            patches.filter(may_contain_fields(*fields))
        ).filter(has_any_field)
    else:
        documents = with_parsed_document(patches)
    typed_cols = {field.column: field.read() for field in JSON_FIELDS}
    return (
        documents.withColumns({"doc_state": document_state(), **typed_cols})
        .withColumnRenamed("id", "patch_id")
        .drop("document")
    )


def parse_patches_for_requests(
    patches: DataFrame, requests: DataFrame, *fields: JsonField
) -> DataFrame:
    """Apply ``parse_patches`` to the given requests' patches without shuffling raw JSON."""

    def parse_and_drop_json(candidates: DataFrame) -> DataFrame:
        return parse_patches(candidates, *fields).drop("data")

    return filter_by_ids(patches, requests.select("request_id"), parse_and_drop_json)


def is_transfer(endpoint: str = TRANSFER_ENDPOINT) -> Column:
    """Check if a patch is a kit transfer. The endpoint's case and trailing slash must match."""
    return col("created_by_endpoint").eqNullSafe(endpoint)


def latest_state_aggregates() -> list[Column]:
    """Build aggregates that select the latest specimen, panel code and status from parsed patches.

    Each value comes from the latest timestamped patch containing the field, with ties broken by id.
    The result is one struct per field; use ``state_columns`` to flatten them.
    """
    has_timestamp = col("created_at").isNotNull()
    return [
        max_by(
            field.column,
            when(
                has_timestamp & col(field.column).isNotNull(),
                struct("created_at", "patch_id"),
            ),
        ).alias(field.column)
        for field in STATE_FIELDS
    ]


def state_columns() -> list[str]:
    """Return the paths of the string columns nested in the ``latest_state_aggregates`` structs."""
    return [f"{field.column}.{name}" for field in STATE_FIELDS for name in field.fields]


def drop_superseded_patches(
    parsed_df: DataFrame, batch_col: str, transfer_endpoint: str = TRANSFER_ENDPOINT
) -> DataFrame:
    """Drop parsed patches that are superseded by others with the same ``batch_col`` value.

    Among a request's patches with the same fields and tests, this keeps the first and last by id,
    the latest by timestamp, and all transfers. Any set of complete batches therefore still yields
    the same creator, transfers, test lists and latest values.
    """
    patch_id = col("patch_id")
    created_at = col("created_at")
    null_flags = [isnull(field.column) for field in STATE_FIELDS]
    windowed_df = GroupWindows(parsed_df, ["request_id", batch_col], ["patch_id"]).add(
        parsed_df.withColumn("shape", struct(col(TESTS.column)["test"], *null_flags)),
        within=["shape"],
        first_id=group_min(patch_id),
        last_id=group_max(patch_id),
        newest_at=group_max(created_at),
    )
    should_keep = patch_id.isin(col("first_id"), col("last_id")) | (
        created_at == col("newest_at")
    )
    return windowed_df.filter(should_keep | is_transfer(transfer_endpoint)).select(
        *parsed_df.columns
    )


def with_email(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``email`` for each row's ``user_id`` (null for unknown users)."""
    return join_lookup(df, users.select(col("id").alias("user_id"), "email"), "user_id")


class PatchHistory:
    """Queries over the patch history of requests.

    Args:
        patches: Either raw patches, whose JSON is parsed on demand for each query, or the
            materialized output of ``parse_patches`` when running multiple queries.
    """

    def __init__(self, patches: DataFrame) -> None:
        self._patches = patches.withColumnRenamed("id", "patch_id")

    @cached_property
    def _windows(self) -> GroupWindows:
        return GroupWindows(self._patches, ["request_id"], ["created_at", "patch_id"])

    def having(self, *fields: JsonField) -> DataFrame:
        """Return the parsed patches that contain at least one of the given fields."""
        if "doc_state" not in self._patches.columns:
            return parse_patches(self._patches, *fields)
        return self._patches.dropna(
            how="all", subset=[field.column for field in fields]
        )

    def dated_values(self, *fields: JsonField) -> DataFrame:
        """Return the ids, timestamp and flattened values of timestamped patches containing a field.

        With multiple fields, each patch yields one row per field it contains. ``member`` holds the
        field's index, and the other fields' columns are null.
        """
        patch_cols = ["request_id", "patch_id", "created_at"]
        timestamped_df = self.having(*fields).filter(col("created_at").isNotNull())
        if len(fields) == 1:
            return timestamped_df.select(*patch_cols, f"{fields[0].column}.*")
        indices = [when(isnotnull(field.column), i) for i, field in enumerate(fields)]
        value_cols = [
            when(col("member") == i, col(field.column)[name]).alias(name)
            for i, field in enumerate(fields)
            for name in field.fields
        ]
        exploded_df = timestamped_df.withColumn(
            "member", explode(array(*indices))
        ).dropna(subset="member")
        return exploded_df.select(*patch_cols, "member", *value_cols)

    def summary(self, transfer_endpoint: str = TRANSFER_ENDPOINT) -> DataFrame:
        """Return patch and transfer counts and the first patch's id and ``user_id`` per request."""
        return self._patches.groupBy("request_id").agg(
            count("*").alias("patch_count"),
            count_if(is_transfer(transfer_endpoint)).alias("transfer_count"),
            F.min("patch_id").alias("first_patch_id"),
            min_by("created_by_id", "patch_id").alias("user_id"),
        )

    def latest(
        self, field: JsonField | Sequence[JsonField], ties: TiePolicy = "all"
    ) -> DataFrame:
        """Return each request's latest timestamped patch containing the field, even as JSON null.

        All patches tied on timestamp are kept by default; ``ties="one"`` keeps only the highest id.
        Multiple fields are looked up in one pass and distinguished as in ``dated_values``.
        """
        fields = [field] if isinstance(field, JsonField) else field
        subgroup_cols = ["member"] if len(fields) > 1 else []
        key_cols = ["request_id", *subgroup_cols]
        value_cols = [name for f in fields for name in f.fields]
        values_df = self.dated_values(*fields)
        if ties == "one":
            latest_patch = F.max(struct("created_at", "patch_id", *value_cols)).alias(
                "patch"
            )
            latest_df = (
                values_df.groupBy(*key_cols)
                .agg(latest_patch)
                .select(*key_cols, "patch.*")
            )
        else:
            windowed_df = self._windows.add(
                values_df, subgroup_cols, newest_at=group_max(col("created_at"))
            )
            latest_df = windowed_df.filter(col("created_at") == col("newest_at"))
        return latest_df.select(
            *key_cols, "patch_id", col("created_at").alias("patched_at"), *value_cols
        )

    def state(self) -> DataFrame:
        """Return the latest specimen, panel code and status for each request with any of them."""
        return (
            self.having(*STATE_FIELDS)
            .groupBy("request_id")
            .agg(*latest_state_aggregates())
            .select("request_id", *state_columns())
        )

    def entries(self) -> DataFrame:
        """Explode each patch's test array into rows, with the zero-based index in ``entry_no``."""
        patch_cols = ["request_id", "patch_id", "created_at"]
        return (
            self.having(TESTS)
            .select(*patch_cols, posexplode(TESTS.column).alias("entry_no", "entry"))
            .select(*patch_cols, "entry_no", "entry.*")
        )

    def marked_entries(self) -> DataFrame:
        """Return all entries, with ``is_current`` true unless a higher-id patch lists the test."""
        entries = self._windows.add(
            self.entries(), within=["test"], last_patch_id=group_max(col("patch_id"))
        )
        return entries.withColumn("is_current", col("patch_id") == col("last_patch_id"))

    def test_lists(self) -> DataFrame:
        """Return current ``tests`` and ``statuses``, ``;``-delimited, per request with entries.

        Each test comes from the highest-id patch that lists it. The lists are sorted by test so
        they can be compared across requests. Nulls are dropped from each list independently, so
        the two may differ in length.
        """
        # Spark also applies the rank filter before the shuffle, so each scan task emits only one
        # patch per request and test, regardless of history length.
        test_window = Window.partitionBy("request_id", "test").orderBy(desc("patch_id"))
        current_entries = (
            self.entries().withColumn("age", rank().over(test_window)).filter("age = 1")
        )
        sortable_entry = struct(
            isnull("test").alias("nameless"), "test", "entry_no", "test_status"
        )
        return (
            current_entries.groupBy("request_id")
            .agg(sort_array(collect_list(sortable_entry)).alias("current"))
            .select(
                "request_id",
                join_non_null(col("current.test"), ";").alias("tests"),
                join_non_null(col("current.test_status"), ";").alias("statuses"),
            )
        )

    def original_test_lists(self) -> DataFrame:
        """Split each request's tests into those from its first patch with tests and later ones."""

        def build_test_list(in_first_patch: bool) -> Column:
            first_patch_id = col("first_patch_id")
            matches = F.filter(
                "debuts", lambda x: (x.patch_id == first_patch_id) == in_first_patch
            )
            return join_non_null(matches["test"], ";")

        return (
            self.entries()
            .filter(col("test").isNotNull())
            .groupBy("request_id", "test")
            .agg(F.min("patch_id").alias("patch_id"))
            .groupBy("request_id")
            .agg(
                F.min("patch_id").alias("first_patch_id"),
                sort_array(collect_list(struct("test", "patch_id"))).alias("debuts"),
            )
            .select(
                "request_id",
                "first_patch_id",
                build_test_list(in_first_patch=True).alias("first_tests"),
                build_test_list(in_first_patch=False).alias("added_tests"),
            )
        )

    def status_periods(self) -> DataFrame:
        """Collapse consecutive equal statuses into periods, each valid until the next starts."""
        statuses = self.dated_values(STATUS)
        if self._windows.is_sliced:
            statuses = materialize(statuses)
        status_changed = isnull("before") | ~col("before.status").eqNullSafe(
            col("status")
        )
        windowed_df = self._windows.add(
            statuses,
            keep_slices=True,
            before=nearest_earlier(struct("status")),
            to_come=later_sum(lit(1)),
        )
        period_starts = windowed_df.filter(status_changed).withColumn(
            "remaining", zeroifnull("to_come") + 1
        )
        periods = self._windows.add(
            period_starts,
            periods_before=earlier_sum(lit(1)),
            following=nearest_later(struct("created_at", "remaining")),
        )
        return periods.select(
            "request_id",
            (zeroifnull("periods_before") + 1).alias("period_no"),
            "status",
            col("created_at").alias("valid_from"),
            col("following.created_at").alias("valid_to"),
            (col("remaining") - zeroifnull("following.remaining")).alias("patch_count"),
        )
