"""Registry of entry points by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from repeatscan.queries import (
    detection,
    enrichment,
    estimates,
    follow_ups,
    history,
    linkage,
    quality,
    reports,
)

ENTRY_POINTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        reports,
        detection,
        history,
        enrichment,
        follow_ups,
        linkage,
        quality,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
