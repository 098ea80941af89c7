"""Folds and bounded samples that don't depend on partitions or order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id as text, modulo the number of folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def about(rows: int, total: int, *keys: Column) -> Column:
    """True for about so many of all rows, by hash of the keys; for small numbers some more, so that a few stay."""
    share = min(1.0, (rows + 3 * math.sqrt(rows)) / max(1, total))
    return F.pmod(F.xxhash64(*keys, F.lit(11)), F.lit(1 << 30)) <= int(share * (1 << 30))


def bounded(df: DataFrame, rows: int, key: str) -> DataFrame:
    """At most so many rows, chosen by hash of the key."""
    return df.where(about(rows, df.count(), F.col(key))).limit(rows)
