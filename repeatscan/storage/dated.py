"""An output table partitioned by report date."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from repeatscan.functions.utc import is_in_dates
from repeatscan.session import run_concurrently
from repeatscan.storage import csv_files
from repeatscan.storage.files import find, create_empty_df

# Spreadsheet applications are limited to just over a million rows, so split larger outputs.
_MAX_CSV_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class DatePartitionedTable:
    """A directory of ``report_date=YYYY-MM-DD`` partitions. ``schema`` includes ``report_date``."""

    spark: SparkSession
    folder: str
    schema: StructType
    file_format: Literal["parquet", "csv"] = "parquet"

    def dates(self) -> list[date]:
        """Return the partition dates, newest first."""
        partitions = find(self.spark, self.folder, "report_date=*")
        return [
            date.fromisoformat(name.partition("=")[2]) for name in reversed(partitions)
        ]

    def path(self, report_date: date) -> str:
        """Return the partition directory for a date."""
        return f"{self.folder}/report_date={report_date.isoformat()}"

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for the given dates, or all partitions by default."""
        paths = [
            self.path(day) for day in self.dates() if dates is None or day in dates
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        options = csv_files.read_options() if self.file_format == "csv" else {}
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.folder, **options
        )
        return df.select(*self.schema.names)

    def replace(self, dates: Collection[date], df: DataFrame) -> None:
        """Overwrite the partitions for the given dates with ``df``, leaving all others unchanged.

        Dates with no rows get an empty file. Sort order is preserved across a partition's files
        when read in filename order. ``df`` is evaluated twice and should be cheap to compute.
        """
        df = df.filter(is_in_dates(col("report_date"), dates))
        non_empty_dates = {
            day for (day,) in df.select("report_date").distinct().collect()
        }
        if non_empty_dates:
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("report_date").save(self.folder)
        empty_df = create_empty_df(self.spark, self.schema).drop("report_date")
        empty_partition_paths = [self.path(day) for day in set(dates) - non_empty_dates]
        run_concurrently(
            self.spark,
            *(
                partial(self._writer(empty_df).save, path)
                for path in empty_partition_paths
            ),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        if self.file_format == "csv":
            writer.options(
                maxRecordsPerFile=_MAX_CSV_ROWS_PER_FILE, **csv_files.WRITE_OPTIONS
            )
        return writer
