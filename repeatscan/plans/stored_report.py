"""The raw report stored as a Parquet table, with per-date reruns and resumable backfills."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, lit

from repeatscan.dates import DateLike, as_date, date_range
from repeatscan.plans.report import REPORT_SCHEMA, build_report
from repeatscan.settings import ReportSettings
from repeatscan.sources.schemas import DATE, columns
from repeatscan.sources.tables import Sources
from repeatscan.storage.dated import DatePartitionedTable
from repeatscan.storage.files import read_parquet_or_empty
from repeatscan.storage.scratch import scratch_scope

_MONTHS_PER_STEP = 3


class StoredReport:
    """A report partitioned by date under ``rows/``, with completed dates logged in ``completed/``.

    Attributes:
        rows: The stored report.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ReportSettings = ReportSettings(),
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._ledger = f"{folder}/completed"
        self.rows = DatePartitionedTable(spark, f"{folder}/rows", REPORT_SCHEMA)

    def run(self, sources: Sources, dates: Iterable[DateLike]) -> None:
        """Compute the report for the given dates and overwrite only their partitions.

        A failed rerun must be retried: its dates are still marked completed by the earlier run.
        """
        with scratch_scope(self._spark):
            report = build_report(sources, dates, self._settings)
            self.rows.replace(report.dates, report.rows)
        self._calendar(report.dates).write.mode("append").parquet(self._ledger)

    def completed_dates(self) -> set[date]:
        """Return the dates with a completed run, including those without repeats."""
        completion_log = read_parquet_or_empty(
            self._spark, self._ledger, columns(report_date=DATE)
        )
        return set(completion_log.agg(collect_set("report_date")).first()[0])

    def backfill_steps(
        self, sources: Sources, start_date: DateLike, end_date: DateLike
    ) -> Iterator[list[date]]:
        """Backfill the pending dates in a range, one job per step, and yield each step's dates.

        The latest month has the highest priority and runs first. Earlier months follow a few at a
        time to share work across their overlapping lookback windows. A date is marked completed
        only after its rows are written, so after any interruption the same call recomputes
        partially written dates and skips completed ones.
        """
        end_date = as_date(end_date)

        def get_step_index(day: date) -> int:
            months_back = (end_date.year - day.year) * 12 + end_date.month - day.month
            return math.ceil(months_back / _MONTHS_PER_STEP)

        completed = self.completed_dates()
        pending = [
            day for day in date_range(start_date, end_date) if day not in completed
        ]
        for _, step_dates in groupby(pending, key=get_step_index):
            dates = list(step_dates)
            self.run(sources, dates)
            yield dates

    def backfill(
        self, sources: Sources, start_date: DateLike, end_date: DateLike
    ) -> list[date]:
        """Run ``backfill_steps`` to completion and return the computed dates."""
        return [
            day
            for step_dates in self.backfill_steps(sources, start_date, end_date)
            for day in step_dates
        ]

    def daily_totals(self, start_date: DateLike, end_date: DateLike) -> DataFrame:
        """Return control totals for every date in a range, with 0 for dates without stored rows."""
        dates = date_range(start_date, end_date)
        totals = (
            self.rows.read(dates)
            .groupBy("report_date", "id", "converted")
            .agg(
                count("*").alias("copies"),
                F.sum("clinic_barcode_volume").alias("volume"),
            )
            .groupBy("report_date")
            .agg(
                F.sum("copies").alias("row_count"),
                count("*").alias("request_count"),
                count_if("converted").alias("converted_count"),
                F.sum("volume").alias("volume_sum"),
            )
        )
        return self._calendar(dates).join(totals, "report_date", "left").fillna(0)

    def _calendar(self, dates: list[date]) -> DataFrame:
        date_array = lit([day.isoformat() for day in dates]).cast("array<date>")
        return self._spark.tvf.explode(date_array).toDF("report_date")
