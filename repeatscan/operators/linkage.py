"""Record linkage for requests that share a person, barcode or requisition number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from repeatscan.functions.documents import (
    SPECIMEN,
    json_type,
    may_contain_fields,
    get_json_value,
    with_parsed_document,
)
from repeatscan.operators.graphs import find_roots, with_cluster_columns
from repeatscan.operators.history import PatchHistory, is_transfer
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.persons import (
    has_full_name,
    filter_named_requests,
    with_name_keys,
)
from repeatscan.operators.windows import GroupWindows, group_min, nearest_earlier
from repeatscan.settings import PERSON_KEY_COLUMNS
from repeatscan.storage.scratch import materialize


def find_shared_barcodes(requests: DataFrame, history: PatchHistory) -> DataFrame:
    """Find barcodes shared by two or more persons, on their requests or those requests' patches.

    ``transferred`` is true if a kit transfer assigned the barcode to any of the requests.
    """
    named_requests = filter_named_requests(requests).select(
        "request_id", *PERSON_KEY_COLUMNS, "barcode"
    )
    patch_barcodes = (
        history.having(SPECIMEN)
        .groupBy("request_id", col("specimen.specimen_barcode").alias("barcode"))
        .agg(F.max(is_transfer()).alias("transferred"))
    )
    # Avoid double-counting a request when a patch repeats the request's own barcode.
    from_patches = join_lookup(
        patch_barcodes,
        named_requests.withColumnRenamed("barcode", "own_barcode"),
        "request_id",
        "inner",
    ).select(
        "barcode",
        *PERSON_KEY_COLUMNS,
        "transferred",
        (~col("barcode").eqNullSafe(col("own_barcode"))).alias("adds_request"),
    )
    from_requests = named_requests.select(
        "barcode", *PERSON_KEY_COLUMNS, lit(False), lit(True)
    )
    return (
        from_patches.union(from_requests)
        .filter(col("barcode") != "")
        .groupBy("barcode", *PERSON_KEY_COLUMNS)
        .agg(
            count_if("adds_request").alias("requests"),
            F.max("transferred").alias("moved"),
        )
        .groupBy("barcode")
        .agg(
            F.sum("requests").alias("request_count"),
            count("*").alias("person_count"),
            F.max("moved").alias("transferred"),
        )
        .filter(col("person_count") > 1)
    )


def cluster_linked_requests(requests: DataFrame) -> DataFrame:
    """Cluster linked requests, returning each with its cluster's minimum request id and size.

    Each request is linked only to the minimum request id with the same match key, so a key shared
    by n requests produces n edges.
    """

    def make_match_key(
        kind: str, condition: Column, value_col: str, extra: Column = lit(None)
    ) -> Column:
        return struct(when(condition, col(value_col)), extra.alias("more"), lit(kind))

    key_cols = ["value", "more", "kind"]
    keyed_requests = with_name_keys(requests)
    match_keys = array(
        make_match_key(
            "person", has_full_name(), "last_key", struct("first_key", "dob")
        ),
        make_match_key("barcode", col("barcode") != "", "barcode"),
        make_match_key("number", col("requisition_number") != "", "requisition_number"),
    )
    keys_df = keyed_requests.select(
        "request_id", inline(match_keys).alias(*key_cols)
    ).dropna(subset="value")
    edges = GroupWindows(keys_df, key_cols, ["request_id"]).add(
        keys_df, hub=group_min(col("request_id"))
    )
    return with_cluster_columns(
        keyed_requests.select("request_id"),
        "request_id",
        edges.select("request_id", "hub"),
    )


def get_received_barcodes(patches: DataFrame) -> DataFrame:
    """Return the first non-empty string ``barcode`` each request received in a kit transfer."""
    value = get_json_value(SPECIMEN.fields["specimen_barcode"])
    return (
        with_parsed_document(
            patches.filter(is_transfer() & may_contain_fields(SPECIMEN))
        )
        .withColumn("barcode", when(json_type(value) == "string", value.cast("string")))
        .filter(col("barcode") != "")
        .groupBy("request_id")
        .agg(min_by("barcode", "id").alias("barcode"))
    )


def build_transfer_lineage(requests: DataFrame, patches: DataFrame) -> DataFrame:
    """Trace each request that received a kit to its source and the root of its transfer chain.

    The source is the most recent earlier request whose own barcode matches the received one. A
    window over the union of a barcode's owners and receivers avoids a pairwise join.
    """
    request_barcodes = requests.select(
        col("id").alias("request_id"), "created_at", "barcode"
    )
    receivers = materialize(
        request_barcodes.drop("barcode").join(
            get_received_barcodes(patches), "request_id"
        )
    )
    owners = request_barcodes.filter(col("barcode") != "")
    # A request's receiver row sorts before its owner row, so it is never its own source.
    events = receivers.withColumn("owns", lit(False)).unionByName(
        owners.withColumn("owns", lit(True))
    )
    sources = (
        GroupWindows(events, ["barcode"], ["created_at", "request_id", "owns"])
        .add(events, source_id=nearest_earlier(when(col("owns"), col("request_id"))))
        .filter(~col("owns") & isnotnull("source_id"))
    )
    return find_roots(sources.select("request_id", "source_id")).toDF(
        "request_id", "source_id", "root_id", "hops"
    )
