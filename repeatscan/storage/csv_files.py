"""A CSV dialect that round-trips every value without loss.

Null is written as an empty field and the empty string as ``""``. Quotes are escaped by doubling,
whitespace and line breaks are preserved, and timestamps have microsecond precision.
"""

from __future__ import annotations

from uuid import uuid4

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_options() -> dict[str, str]:
    """Return options that read this dialect and validate each file's header against the schema.

    Spark only distinguishes an empty field from ``""`` when ``nullValue`` is non-empty. A random
    sentinel avoids collisions with real values.
    """
    return {
        **WRITE_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
    }
