"""Sheet background colors: one per patient name, plus four conditional cell highlights."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, lower, sha2, substring, when

# The highlight palette that lab staff are used to.
WHITE = "white"
GREEN = "#a6ffb3"
BLUE = "#a6fcff"
RED = "#ffa6b2"
ORANGE = "#ffb52b"
PINK = "#ffe8ff"

# Keeping every RGB channel in this range gives an HSL lightness between 0.70 and 0.99.
_LIGHT_CHANNEL_RANGE = range(179, 253)


def hash_name(name: Column | str, salt: str) -> Column:
    """Return a salted hash of the lowercased name as a 64-character hex token.

    The secret salt prevents dictionary attacks on the tokens. Only its digest appears in the
    query plan, but that digest is enough to compute tokens, so treat event logs as confidential
    too.
    """
    if not salt:
        raise ValueError("the name salt must not be empty")
    key = lit(hashlib.sha256(salt.encode()).hexdigest())
    inner_hash = sha2(concat(key, lower(name)), 256)
    return sha2(concat(key, inner_hash), 256)


def token_to_color(token: Column | str) -> Column:
    """Map a token to a deterministic light ``#rrggbb`` color."""
    seeds = [
        conv(substring(token, start, 6), 16, 10).cast("int") for start in (1, 7, 13)
    ]
    channels = [
        seed % len(_LIGHT_CHANNEL_RANGE) + _LIGHT_CHANNEL_RANGE.start for seed in seeds
    ]
    return lower(concat(lit("#"), *map(F.hex, channels)))


def highlight_colors(
    order_flow: str, transfer_count: str, converted: str, sample_count: str
) -> list[Column]:
    """Return highlights for EMR requests, kit transfers, conversion and unexpected sample counts."""
    is_emr = lower(order_flow).rlike(r"(?U)\A[_\s]*emr[_\s]*\z")
    return [
        when(is_emr, BLUE).otherwise(WHITE).alias("flow_color"),
        when(col(transfer_count) > 0, RED).otherwise(GREEN).alias("transfer_color"),
        when(col(converted), ORANGE).otherwise(PINK).alias("converted_color"),
        when(col(sample_count) == 1, GREEN).otherwise(RED).alias("sample_color"),
    ]
