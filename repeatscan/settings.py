"""Settings for repeat detection, report generation and display."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

NAME_KEY_COLUMNS = ("first_key", "last_key")
PERSON_KEY_COLUMNS = (*NAME_KEY_COLUMNS, "dob")

# The endpoint that transfers a kit to a request.
TRANSFER_ENDPOINT = "/sales/transfer-kits/"

TiePolicy = Literal["all", "one"]


def check_search_range(lookback_days: int, max_gap_days: int) -> None:
    """Raise ``ValueError`` if the lookback window or maximum gap is out of range."""
    if lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, not {lookback_days}")
    if max_gap_days < 0:
        raise ValueError(f"max_gap_days must not be negative, not {max_gap_days}")


@dataclass(frozen=True)
class RepeatRule:
    """The definition of a repeat request.

    Attributes:
        lookback_days: The report for date D covers requests created between midnight UTC on
            D - ``lookback_days`` and midnight UTC on D + 1, both exclusive.
        max_gap_days: Exclude a request if the gap since the previous one, in days rounded half
            up, exceeds this value.
        person: The columns that identify a patient. ``first_key`` and ``last_key`` are the
            lowercased names; any column of the requests table can also be used.
        refined_slug: Requests for products with this slug are repeats only if their tests match.
        placeholder_names: Case-insensitive (first name, last name) pairs that are not real
            patients. Their requests never count as repeats. Lab-specific and empty by default.
    """

    lookback_days: int = 30
    max_gap_days: int = 30
    person: tuple[str, ...] = PERSON_KEY_COLUMNS
    refined_slug: str = "panel"
    placeholder_names: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        check_search_range(self.lookback_days, self.max_gap_days)
        if not self.person:
            raise ValueError("person must name at least one column")

    @property
    def group(self) -> tuple[str, ...]:
        """The grouping key columns for repeat detection."""
        return (*self.person, "product_id")


@dataclass(frozen=True)
class ReportSettings:
    """Settings for computing report rows.

    Attributes:
        rule: The rule that identifies repeat requests.
        ties: When several patches tie for latest, ``"all"`` emits a report row for each and
            ``"one"`` keeps the patch with the highest id.
        strict_json: Fail on a patch that is not valid JSON instead of counting and skipping it.
        transfer_endpoint: Patches made through this endpoint count as kit transfers.
    """

    rule: RepeatRule = RepeatRule()
    ties: TiePolicy = "all"
    strict_json: bool = False
    transfer_endpoint: str = TRANSFER_ENDPOINT

    def __post_init__(self) -> None:
        if self.ties not in ("all", "one"):
            raise ValueError(f"ties must be 'all' or 'one', not {self.ties!r}")


@dataclass(frozen=True)
class LinkAddresses:
    """Base URLs for spreadsheet hyperlinks. The linked value is appended to the URL."""

    request: str = "https://desk.example/request/"
    facility: str = "https://desk.example/facility/"
    barcode: str = "https://desk.example/search/?q="
    account: str = "https://crm.example/"


@dataclass(frozen=True)
class DisplaySettings:
    """Settings for displaying report rows.

    Attributes:
        links: Show spreadsheet hyperlink formulas instead of plain text.
        show_names: Show the patient's initials. Full names are never shown.
        addresses: Base URLs for the hyperlinks.
        color_by_initials: Derive a row's background color from the initials, not the full name.
    """

    links: bool = True
    show_names: bool = False
    addresses: LinkAddresses = LinkAddresses()
    color_by_initials: bool = False
