"""Exact money arithmetic.

Amounts are stored as unrounded doubles. A double sum depends on the order rows meet, so a
report could change with partitioning. Each amount is rounded to six decimals as a
``decimal(38,6)``; decimal sums are exact and order-free, and the total is cast back to
double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def exact_money(c: Column | str) -> Column:
    """A double amount rounded half-up to six decimals, as an exact decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 6).cast(MONEY)


def money_total(c: Column | str) -> Column:
    """Aggregate: exact sum of amounts, each rounded to six decimals; returned as a decimal."""
    return F.sum(exact_money(c))
