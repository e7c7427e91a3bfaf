"""Blocking key generation for one bucket of records, run inside a task.

Each record has on the order of a hundred keys, few of which are shared. Records that can share a
key have the same ``group`` and are in the same bucket, so unshared keys are dropped here, before
any shuffle. Rows marked ``is_split`` belong to a group that spans many buckets, and keep all keys.

A key is a 64-bit hash of a coarse *block* and a value that subdivides it.
"""

from __future__ import annotations

import sys
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_SCHEMA = "person_id long, key long, is_anchor boolean"

# Offsets, in days, for a date that is off by a day, a month or a year.
DATE_ERROR_DAYS = (1, 28, 29, 30, 31, 365, 366)

# Keys enumerate edits within a prefix of this length. Later edits leave the prefix unchanged, so
# matching long names still share a key.
KEY_PREFIX_LENGTH = 12


class _MaskedValues(NamedTuple):
    """A matrix of values with one row per record, and its validity mask (``counts``)."""

    values: np.ndarray
    counts: np.ndarray

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(positions in rows, values)`` for the valid values of the given rows."""
        positions, columns = np.nonzero(self.counts[rows])
        return positions, self.values[rows[positions], columns]


class _Blocks:
    """Groups subdivided into blocks by value. Most records are singletons and need no keys."""

    def __init__(
        self, records: pa.Table, scheme: str, block_values: _MaskedValues
    ) -> None:
        self._persons = records["person_id"].to_numpy()
        self._is_split = records["is_split"].to_numpy()
        rows, values = block_values.of(np.arange(len(records)))
        blocks = _hash(records["group"].to_numpy(), scheme)[rows] + values
        is_shared = self._may_link(rows, blocks, np.ones(len(rows), bool))
        self._rows = rows[is_shared]
        self._blocks = blocks[is_shared]

    def keys(self, *key_specs: tuple[str, _MaskedValues, bool]) -> pa.Table:
        """Return the keys that may link records. Each spec is ``(label, values, is_anchor)``."""
        parts = []
        for label, key_values, is_anchor in key_specs:
            positions, values = key_values.of(self._rows)
            keys = _hash(self._blocks, label)[positions] + values
            parts.append(
                (self._rows[positions], keys, np.full(len(positions), is_anchor))
            )
        rows, keys, anchor_mask = map(np.concatenate, zip(*parts))
        key_table = pa.table(
            {"person_id": self._persons[rows], "key": keys, "is_anchor": anchor_mask}
        )
        return key_table.filter(self._may_link(rows, keys, anchor_mask))

    def _may_link(
        self, rows: np.ndarray, keys: np.ndarray, anchor_mask: np.ndarray
    ) -> np.ndarray:
        """Flag keys that an anchor shares with another person, or may share across buckets."""
        (codes, unique_keys), person_ids = pd.factorize(keys), self._persons[rows]
        has_anchor, has_other = np.zeros((2, len(unique_keys)), bool)
        anchor_ids = np.zeros(len(unique_keys), person_ids.dtype)
        anchor_ids[codes[anchor_mask]], has_anchor[codes[anchor_mask]] = (
            person_ids[anchor_mask],
            True,
        )
        has_other[codes[person_ids != anchor_ids[codes]]] = True
        return (has_anchor & has_other)[codes] | self._is_split[rows]


def build_birth_date_keys(records: pa.Table) -> pa.Table:
    """Build keys for up to two typos, a name prefix match, or a shared name at the same facility."""
    renames = {"name": "other", "other": "name"}
    swapped = records.rename_columns(
        [renames.get(name, name) for name in records.column_names]
    )
    records = pa.concat_tables([records, swapped.select(records.column_names)])
    name = _leading_code_points(records["name"])
    other = _leading_code_points(records["other"])
    exact_name_keys = _Blocks(
        records, "born", _hash_whole_names(records["other"], other)
    ).keys(
        ("typos", _hash_deletion_variants(name, by=2), True),
        ("begins", _hash_whole_names(records["name"], name), True),
        ("begins", _hash_prefixes(name), False),
        ("facility", _single_value_per_row(*_known(records["facility_id"])), True),
    )
    fuzzy_name_keys = _Blocks(
        records, "born_typo", _hash_deletion_variants(other, by=1)
    ).keys(("typos", _hash_deletion_variants(name, by=1), True))
    return pa.concat_tables([exact_name_keys, fuzzy_name_keys])


def build_full_name_keys(records: pa.Table) -> pa.Table:
    """Build keys for an identical, mistyped or missing birth date."""
    all_rows = _flag_values(np.ones(len(records), bool))
    return _Blocks(records, "named", all_rows).keys(
        *_build_date_key_variants(records["birth_day"])
    )


def build_facility_name_keys(records: pa.Table) -> pa.Table:
    """Build keys for up to one typo in the other name, with a similar or any birth date."""
    all_rows = _flag_values(np.ones(len(records), bool))
    blocks = _Blocks(
        records,
        "local",
        _hash_deletion_variants(_leading_code_points(records["other"]), by=1),
    )
    return blocks.keys(
        *_build_date_key_variants(records["birth_day"]), ("any_date", all_rows, True)
    )


def _hash(values: np.ndarray, label: str) -> np.ndarray:
    salt = pd.util.hash_array(np.array([label], object)).view(np.int64)
    return pd.util.hash_array(values + salt).view(np.int64)


def _known(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return column.fill_null(0).to_numpy().astype(np.int64), column.is_valid().to_numpy()


def _single_value_per_row(values: np.ndarray, mask: np.ndarray) -> _MaskedValues:
    return _MaskedValues(values[:, None], mask[:, None])


def _flag_values(mask: np.ndarray) -> _MaskedValues:
    return _single_value_per_row(np.zeros(len(mask), np.int64), mask)


def _leading_code_points(names: pa.ChunkedArray) -> np.ndarray:
    """Return the leading code points of each name, zero-padded."""
    prefixes = names.to_numpy().astype(f"U{KEY_PREFIX_LENGTH}")
    return prefixes.view(np.uint32).reshape(-1, KEY_PREFIX_LENGTH).astype(np.int64)


def _hash_masked_names(code_points: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Hash the subsequence that each mask selects from each name."""
    weights = _hash(np.arange(KEY_PREFIX_LENGTH + 1), "place") | 1
    return code_points @ (weights[masks.cumsum(axis=1)] * masks).T


def _hash_deletion_variants(code_points: np.ndarray, by: int) -> _MaskedValues:
    """Hash each name and all its variants with up to ``by`` characters deleted."""
    positions = range(KEY_PREFIX_LENGTH)
    deletions = [
        deleted for count in range(by + 1) for deleted in combinations(positions, count)
    ]
    masks = np.array(
        [[position not in deleted for position in positions] for deleted in deletions]
    )
    last_deleted = np.array([max(deleted, default=-1) for deleted in deletions])
    return _MaskedValues(
        _hash_masked_names(code_points, masks),
        last_deleted < np.count_nonzero(code_points, axis=1)[:, None],
    )


def _hash_prefixes(code_points: np.ndarray) -> _MaskedValues:
    lengths = np.arange(3, KEY_PREFIX_LENGTH)
    masks = np.arange(KEY_PREFIX_LENGTH) < lengths[:, None]
    return _MaskedValues(
        _hash_masked_names(code_points, masks), code_points[:, lengths] != 0
    )


def _hash_whole_names(names: pa.ChunkedArray, code_points: np.ndarray) -> _MaskedValues:
    """Hash each name in full. A short name gets the same hash as the equivalent prefix."""
    hashes = _hash_masked_names(code_points, np.ones((1, KEY_PREFIX_LENGTH), bool))[
        :, 0
    ]
    is_long = code_points[:, -1] != 0
    hashes[is_long] = pd.util.hash_array(names.filter(is_long).to_numpy()).view(
        np.int64
    )
    return _single_value_per_row(hashes, np.ones(len(hashes), bool))


def _build_date_key_variants(
    birth_days: pa.ChunkedArray,
) -> list[tuple[str, _MaskedValues, bool]]:
    days, has_date = _known(birth_days)
    return [
        ("date", _single_value_per_row(_to_yyyymmdd(days), has_date), True),
        ("date", _later_date_variants(days, has_date), False),
        ("undated", _flag_values(~has_date), True),
        ("undated", _flag_values(has_date), False),
    ]


def _to_yyyymmdd(days: np.ndarray) -> np.ndarray:
    """Convert days since the Unix epoch to YYYYMMDD integers."""
    months = days.astype("datetime64[D]").astype("datetime64[M]")
    year, month = np.divmod(months.astype(np.int64), 12)
    day = days - months.astype("datetime64[D]").astype(np.int64)
    return (year + 1970) * 10_000 + (month + 1) * 100 + day + 1


def _later_date_variants(days: np.ndarray, has_date: np.ndarray) -> _MaskedValues:
    """Return later dates that differ by ``DATE_ERROR_DAYS``, one digit or a day/month swap."""
    original = _to_yyyymmdd(days)[:, None]
    shifted = _to_yyyymmdd(days[:, None] + DATE_ERROR_DAYS)
    swapped = original // 10_000 * 10_000 + original % 100 * 100 + original // 100 % 100
    digit_typos = [
        original + (np.arange(1, 10) - original // place % 10) * place
        for place in 10 ** np.arange(8)
    ]
    variants = np.hstack([shifted, swapped, *digit_typos])
    is_later_date = (
        (variants > original) & (variants % 10_000 < 1300) & (variants % 100 < 32)
    )
    return _MaskedValues(variants, is_later_date & has_date[:, None])
