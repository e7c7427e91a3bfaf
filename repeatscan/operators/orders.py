"""Order conversion flags and order, kit and sample counts for requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from repeatscan.operators.lookups import join_lookup, filter_by_ids
from repeatscan.storage.scratch import materialize


def with_converted(requests: DataFrame, lab_orders: DataFrame) -> DataFrame:
    """Add ``converted``, true if the request has an order. Multiple orders do not duplicate rows."""
    ordered_uuids = lab_orders.select(col("request_uuid").alias("uuid")).distinct()
    flagged = join_lookup(
        requests, ordered_uuids.withColumn("converted", lit(True)), "uuid"
    )
    return flagged.withColumn("converted", isnotnull("converted"))


@dataclass(frozen=True)
class Orders:
    """Lab orders, their kits, and the samples received in those kits."""

    lab_orders: DataFrame
    kits: DataFrame
    samples: DataFrame

    def of_requests(self, requests: DataFrame) -> Orders:
        """Filter all three tables to the given requests, dropping unrelated rows at scan time."""
        uuids = requests.select(col("uuid").alias("request_uuid"))
        lab_orders = materialize(filter_by_ids(self.lab_orders, uuids))
        kits = materialize(
            filter_by_ids(self.kits, lab_orders.select(col("id").alias("order_id")))
        )
        samples = filter_by_ids(self.samples, kits.select(col("id").alias("kit_id")))
        return Orders(lab_orders, kits, samples)

    def add_counts(self, requests: DataFrame) -> DataFrame:
        """Add ``converted`` and the order, kit and sample counts for each request.

        ``order_count``, ``kit_count`` and ``actual_sample_count`` default to 0.
        ``order_sample_count`` is the value shown in the report. It counts each order without kits
        and each kit without samples as 1, so it is at least 1, or null if there is no order.
        """
        return (
            join_lookup(requests, self._counts_by_uuid(), "uuid")
            .withColumn("converted", isnotnull("order_count"))
            .fillna(0, ["order_count", "kit_count", "actual_sample_count"])
        )

    def _counts_by_uuid(self) -> DataFrame:
        """Compute counts per request UUID, pre-aggregating each level to keep joins one-to-one."""
        counts_by_kit = self.samples.groupBy("kit_id").count().toDF("id", "samples")
        counts_by_order = (
            self.kits.join(counts_by_kit, "id", "left")
            .groupBy(col("order_id").alias("id"))
            .agg(
                count("*").alias("kits"),
                F.sum("samples").alias("kit_samples"),
                F.sum(coalesce("samples", lit(1))).alias("figure"),
            )
        )
        return (
            self.lab_orders.join(counts_by_order, "id", "left")
            .groupBy(col("request_uuid").alias("uuid"))
            .agg(
                count("*").alias("order_count"),
                F.sum("kits").alias("kit_count"),
                F.sum("kit_samples").alias("actual_sample_count"),
                F.sum(coalesce("figure", lit(1))).alias("order_sample_count"),
            )
        )
