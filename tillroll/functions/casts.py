"""Numeric casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_long(c: Column | str) -> Column:
    """Round a whole-numbered float half away from zero and cast it to bigint.

    A bare cast would truncate 2.5 to 2. Values outside the bigint range become null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 0).try_cast("bigint")
