"""Surrogate keys and key helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a missing part inside a surrogate key; a present part is written as
# "<length>:<text>", so no two different tuples encode to the same string.
NULL_PART = "~"
UNKNOWN_KEY = "-1"


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic, non-null MD5 key of a natural key.

    Each part is cast to text and length-prefixed before joining, so a null part, an empty
    part or a separator inside a value can never make two natural keys collide.
    """
    encoded = []
    for c in cols:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        encoded.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit(NULL_PART)))
    return F.md5(F.concat_ws("|", *encoded))


def default_key(c: Column | str, default: str = UNKNOWN_KEY) -> Column:
    """Replace a missing foreign key with the sentinel member's key."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(default))


def fold_case(c: Column | str) -> Column:
    """Upper-case a join key with full Unicode case mapping, without trimming it."""
    return F.upper(F.col(c) if isinstance(c, str) else c)
