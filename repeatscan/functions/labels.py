"""Display formatting for lab staff: initials, labels and hyperlink formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)


def initial(name: Column | str) -> Column:
    """Return the first code point of a name, preserving empty strings and nulls."""
    return substring(name, 1, 1)


def flow_label(order_flow: Column) -> Column:
    """Title-case a channel code, e.g. ``paper_form`` becomes ``Paper Form``; null if empty."""
    words = regexp_extract_all(order_flow, lit(r"(?U)[^_\s]+"), 0)
    capitalised = transform(
        words, lambda word: concat(upper(initial(word)), lower(substr(word, lit(2))))
    )
    return when(order_flow != "", array_join(capitalised, " "))


def converted_label(converted: Column) -> Column:
    """``converted`` or ``not converted``."""
    return when(converted, "converted").otherwise("not converted")


def hyperlink(base_url: str, target: Column, label: Column) -> Column:
    """Build a ``HYPERLINK`` formula for ``base_url`` plus ``target``; null if any part is null."""
    return concat(
        lit(f'=HYPERLINK("{base_url}'),
        target.cast("string"),
        lit('", "'),
        label.cast("string"),
        lit('")'),
    )


def facility_code(facility_id: Column, code: Column) -> Column:
    """Return the public facility code, or null for negative ids, which mean no facility."""
    return when(facility_id >= 0, code)


def account_link(
    base_url: str, external_id_list: Column, facility_name: Column
) -> Column:
    """Link the facility name to its last listed account, falling back to the plain name."""
    account_id = substring_index(external_id_list, ",", -1)
    return coalesce(hyperlink(base_url, account_id, facility_name), facility_name)
