"""Report export for lab staff: one sheet per date, with links and labels and no patient names.

The output folder contains ``sheets/report_date=YYYY-MM-DD/`` and ``colors/report_date=.../``, which
has one row of colors per sheet row, in the same order. Both are CSV with a header. Sheets are
partitioned by full date, so runs for different days, months and years can share a folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from repeatscan.dates import DateLike, as_date, month_dates, utc_today
from repeatscan.functions.colors import highlight_colors, hash_name, token_to_color
from repeatscan.functions.labels import (
    converted_label,
    facility_code,
    flow_label,
    initial,
)
from repeatscan.functions.utc import to_utc_timestamp_ntz
from repeatscan.operators.display import build_link_formulas
from repeatscan.plans.report import REPORT_SCHEMA, build_report
from repeatscan.session import run_concurrently
from repeatscan.settings import DisplaySettings, ReportSettings
from repeatscan.sources.extract import SourceStore
from repeatscan.sources.tables import Sources, read_sources
from repeatscan.storage.dated import DatePartitionedTable
from repeatscan.storage.files import create_empty_df
from repeatscan.storage.scratch import kept_in_order, scratch_scope

_NAME_COLUMNS = ("patient_first_name", "patient_last_name")


def present(df: DataFrame, display: DisplaySettings = DisplaySettings()) -> DataFrame:
    """Format raw report rows for display and drop the two id columns used only for links."""
    display_columns = {
        **{name: initial(name) for name in _NAME_COLUMNS},
        "id": col("id").cast("string"),
        "created_at": to_utc_timestamp_ntz("created_at"),
        "clinic_external_id": facility_code(
            col("clinic_id"), col("clinic_external_id")
        ),
        "order_flow": flow_label(col("order_flow")),
        "converted": converted_label(col("converted")),
    }
    if display.links:
        links = build_link_formulas(
            display.addresses,
            facility_id="clinic_id",
            code="clinic_external_id",
            name="clinic_name",
            external_ids="salesforces",
        )
        display_columns.update(
            id=links["request_link"],
            clinic_external_id=links["facility_link"],
            clinic_name=links["crm_link"],
            barcode=links["barcode_link"],
        )
    hidden_columns = () if display.show_names else _NAME_COLUMNS
    return df.withColumns(display_columns).drop(
        "clinic_id", "salesforces", *hidden_columns
    )


def build_row_colors(
    df: DataFrame, salt: str, display: DisplaySettings = DisplaySettings()
) -> DataFrame:
    """Compute a name-based background color and four cell colors for each raw report row."""
    name_parts = (
        map(initial, _NAME_COLUMNS) if display.color_by_initials else _NAME_COLUMNS
    )
    return df.withColumn("token", hash_name(concat(*name_parts), salt)).select(
        "report_date",
        col("id").alias("request_id"),
        token_to_color("token").alias("name_color"),
        *highlight_colors("order_flow", "tkpc", "converted", "order_sample_count"),
    )


@dataclass(frozen=True)
class SheetRun:
    """The result of a sheet export.

    Attributes:
        sheets: The output path of each date's sheet, newest first.
        invalid_documents: The number of patches skipped as invalid JSON.
    """

    sheets: dict[date, str]
    invalid_documents: int


class SheetFolder:
    """An output folder of sheets. Writing a date again overwrites its partition.

    Args:
        salt: The secret salt used to derive name colors; see ``hash_name``.

    Attributes:
        sheets: The table of written sheets, for listing or reading back.
        colors: The corresponding table of colors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        salt: str,
        settings: ReportSettings = ReportSettings(),
        display: DisplaySettings = DisplaySettings(),
    ) -> None:
        self._spark = spark
        self._salt = salt
        self._settings = settings
        self._display = display
        sheet, colors = self._render(create_empty_df(spark, REPORT_SCHEMA))
        self.sheets = DatePartitionedTable(
            spark, f"{folder}/sheets", sheet.schema, "csv"
        )
        self.colors = DatePartitionedTable(
            spark, f"{folder}/colors", colors.schema, "csv"
        )

    def write_day(self, sources: Sources, year: int, month: int, day: int) -> SheetRun:
        """Write the sheet for a single date."""
        return self.write(sources, [date(year, month, day)])

    def write_month(
        self, sources: Sources, year: int, month: int, today: DateLike | None = None
    ) -> SheetRun:
        """Write a sheet for each day of a month, up to yesterday if it contains ``today``."""
        return self.write(sources, month_dates(year, month, today))

    def write_month_to_date(
        self, sources: Sources, today: DateLike | None = None
    ) -> SheetRun:
        """Write this month's sheets up to yesterday. This is the scheduled run.

        ``today`` defaults to the current UTC date.
        """
        today = utc_today() if today is None else as_date(today)
        return self.write_month(sources, today.year, today.month, today)

    def write(self, sources: Sources, dates: Iterable[DateLike]) -> SheetRun:
        """Write sheets for the given dates in one job. Dates without repeats get only a header."""
        with scratch_scope(self._spark):
            report = build_report(sources, dates, self._settings)
            with kept_in_order(report.rows) as sorted_rows:
                sheet, colors = self._render(sorted_rows)
                run_concurrently(
                    self._spark,
                    lambda: self.sheets.replace(report.dates, sheet),
                    lambda: self.colors.replace(report.dates, colors),
                )
        paths_by_date = {day: self.sheets.path(day) for day in report.dates}
        return SheetRun(paths_by_date, report.invalid_documents)

    def _render(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return present(df, self._display), build_row_colors(
            df, self._salt, self._display
        )


def sheets_from_extracts(
    spark: SparkSession,
    extract_dirs: Iterable[str],
    dates: Iterable[DateLike],
    folder: str,
    salt: str,
    settings: ReportSettings = ReportSettings(),
) -> SheetFolder:
    """Run the full pipeline: load CSV extracts in order, then write sheets for the given dates.

    Typed tables are written to ``store/`` under ``folder`` and are the only input to the sheets.

    Args:
        dates: The report dates, such as a single day or the output of ``month_dates``.
        settings: The report settings, whose rule defines the look-back period and maximum gap.
    """
    for extract_dir in extract_dirs:
        SourceStore(spark, f"{folder}/store").load(extract_dir)
    output = SheetFolder(spark, folder, salt, settings)
    output.write(read_sources(spark, f"{folder}/store"), dates)
    return output
