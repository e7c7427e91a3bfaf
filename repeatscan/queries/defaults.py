"""Default parameter values for the entry points."""

from __future__ import annotations

import logging
from datetime import date
from secrets import token_hex

from pyspark.sql import SparkSession

from repeatscan.session import NAME_SALT_SETTING

logger = logging.getLogger(__name__)

# Dates used in the worked examples. Scheduled jobs pass their own.
REPORT_DATE = date(2024, 1, 31)
TODAY = date(2024, 2, 15)

_PROCESS_SALT = token_hex(16)


def name_salt(spark: SparkSession) -> str:
    """Return the session's salt for name tokens, falling back to a random per-process salt."""
    salt = spark.conf.get(NAME_SALT_SETTING, None)
    if not salt:
        logger.warning(
            "%s is not set: name tokens will differ between runs", NAME_SALT_SETTING
        )
    return salt or _PROCESS_SALT
