"""How much stock each product needs until the next order."""

from __future__ import annotations

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import local_time
from tillroll.operators.star import fact_candidates


def reorder_levels(lines: DataFrame, as_of: datetime | None = None, days: int = 28, periods: int = 24, cover: float = 0.9) -> DataFrame:
    """Units that cover a product's sales of the next ``days`` days with probability ``cover``, and its units of the last ``days``.

    The forecast is the smallest number that this share of the product's last ``periods`` periods didn't exceed;
    periods without sales count as 0, so a product sold now and then isn't stocked for its best month.
    ``as_of`` is the midnight after the latest sale by default.
    """
    sales = fact_candidates(lines).select("stock_code", "quantity", "invoice_datetime")
    if as_of is None:
        last = sales.agg(F.max("invoice_datetime")).first()[0]
        as_of = last or datetime(1970, 1, 1)
        end = F.timestamp_add("DAY", F.lit(1), F.date_trunc("day", local_time(as_of)).cast("timestamp_ntz"))
    else:
        end = local_time(as_of)
    age = F.timestamp_diff("SECOND", F.col("invoice_datetime"), end)
    period = F.least(F.floor((age - 1) / (days * 86400)), F.lit(periods)).cast("int")  # 0: the latest; all before the last one share a number
    totals = sales.where(F.col("invoice_datetime") < end).groupBy("stock_code", period.alias("period")).agg(F.sum("quantity").alias("units"))
    above = periods - math.ceil(Fraction(str(cover)) * periods)  # periods that may have sold more
    largest_first = F.sort_array(F.collect_list(F.when(F.col("period") < periods, F.col("units"))), asc=False)
    return totals.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("units"))), F.lit(0)).cast("bigint").alias("recent_units"),
        F.coalesce(F.get(largest_first, F.lit(above)), F.lit(0)).cast("double").alias("reorder_level"),
    )
