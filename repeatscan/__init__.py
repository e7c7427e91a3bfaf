"""Detect, explain and report repeat requests in laboratory ordering data with Spark."""

from repeatscan.operators.detection import find_candidates, find_repeats
from repeatscan.plans.report import Report, build_report
from repeatscan.plans.sheets import SheetFolder, present, sheets_from_extracts
from repeatscan.plans.stored_repeats import StoredRepeats
from repeatscan.plans.stored_report import StoredReport
from repeatscan.settings import (
    DisplaySettings,
    LinkAddresses,
    RepeatRule,
    ReportSettings,
)
from repeatscan.sources.database import read_database
from repeatscan.sources.extract import SourceStore
from repeatscan.sources.tables import Sources, load_sources, read_sources

__all__ = [
    "DisplaySettings",
    "LinkAddresses",
    "RepeatRule",
    "Report",
    "ReportSettings",
    "SheetFolder",
    "SourceStore",
    "Sources",
    "StoredRepeats",
    "StoredReport",
    "build_report",
    "find_candidates",
    "find_repeats",
    "load_sources",
    "present",
    "read_database",
    "read_sources",
    "sheets_from_extracts",
]
