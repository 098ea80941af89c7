"""Distinct customers and invoices of any run of months, from one small summary per month.

Distinct counts of months can't be added up, but sketches of their values can be merged. A summary holds two
theta sketches of bounded size; they count exactly up to ``2 ** LG_ENTRIES`` values and with about 1.6 percent standard
error beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.functions.money import MONEY
from tillroll.operators.star import fact_candidates

LG_ENTRIES = 12


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """One row per calendar month with sales: its first day, both sketches and the exact revenue."""
    month = F.to_date(F.trunc(F.to_date("invoice_datetime"), "month")).alias("month")
    return fact_candidates(lines).groupBy(month).agg(
        F.theta_sketch_agg("customer_id", LG_ENTRIES).alias("customers"),
        F.theta_sketch_agg("invoice_no", LG_ENTRIES).alias("invoices"),
        money_total("line_total").cast(MONEY).alias("revenue"),
    )


def active_by_period(summaries: DataFrame) -> DataFrame:
    """Customers, invoices and revenue from each month with sales to each later one. summaries: see ``monthly_summaries``."""
    first = summaries.select(F.col("month").alias("from_month"))
    runs = first.join(summaries, F.col("from_month") <= F.col("month"))  # pairs of months
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def distinct(sketch: str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(sketch, LG_ENTRIES).over(so_far)), F.lit(0)).cast("bigint").alias(sketch)

    return runs.select("from_month", F.col("month").alias("to_month"), distinct("customers"), distinct("invoices"), F.sum("revenue").over(so_far).cast("double").alias("revenue"))
