"""Customer behaviour: retention by cohort, and scores of recency, frequency and revenue.

A customer is a customer id under any country spelling. Lines without an id, a parsed date or a
description don't count. Lines are summed per customer and month or invoice first, so that a
wholesale customer with a large share of all lines costs few rows after the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.functions.money import MONEY

#: Value ranges that are ranked apart from each other.
RANGES = 64


def known_sales(lines: DataFrame) -> DataFrame:
    return lines.where("customer_id is not null and invoice_datetime is not null and description is not null")


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """Active customers and revenue per month of the first purchase and months since then."""
    at = F.col("invoice_datetime")
    month = (F.year(at) * 12 + F.month(at) - 1).cast("bigint")
    monthly = known_sales(lines).groupBy("customer_id", month.alias("month")).agg(money_total("line_total").alias("revenue"))
    since = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    report = since.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast(MONEY).cast("double").alias("revenue")
    )
    won = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return report.withColumn("cohort_customers", won).select(
        F.floor(F.col("cohort") / 12).cast("bigint").alias("cohort_year"),
        (F.pmod("cohort", F.lit(12)) + 1).cast("bigint").alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "revenue",
    ).orderBy("cohort_year", "cohort_month", "months_since")


def activity(lines: DataFrame) -> DataFrame:
    """Latest day, distinct invoices and exact revenue per customer."""
    per_invoice = known_sales(lines).groupBy("customer_id", "invoice_no").agg(
        F.max(F.to_date("invoice_datetime")).alias("last_day"), money_total("line_total").alias("revenue")
    )
    return per_invoice.groupBy("customer_id").agg(
        F.max("last_day").alias("last_day"), F.count("invoice_no").alias("invoices"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def with_smaller(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Adds ``name``, the number of rows whose non-null ``value`` is smaller.

    Distinct values are counted within value ranges, whose totals are added up apart; so no task
    sorts all rows. Approximate quantiles only choose the ranges; the numbers are exact.
    """
    cuts = sorted(set(rows.approxQuantile(value, [i / RANGES for i in range(1, RANGES)], 0.002)))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(value).cast("double"))) if cuts else F.lit(0)
    counts = rows.groupBy(value).agg(F.count("*").alias("_n")).withColumn("_part", part)
    earlier = (Window.unboundedPreceding, -1)
    totals = counts.groupBy("_part").agg(F.sum("_n").alias("_total"))
    totals = totals.select("_part", F.sum("_total").over(Window.orderBy("_part").rowsBetween(*earlier)).alias("_before"))  # RANGES rows at most
    inside = F.sum("_n").over(Window.partitionBy("_part").orderBy(value).rowsBetween(*earlier))
    smaller = counts.withColumn("_inside", inside).join(F.broadcast(totals), "_part")
    smaller = smaller.select(value, (F.coalesce("_inside", F.lit(0)) + F.coalesce("_before", F.lit(0))).alias(name))
    return rows.join(smaller, value)


def rfm_scores(active: DataFrame) -> DataFrame:
    """Scores 1 to 5 by the share of customers that are strictly worse; equal values score alike. active: see ``activity``."""
    n, latest = active.agg(F.count("*"), F.max("last_day")).first()
    rows = active.withColumn("recency_days", F.date_diff(F.lit(latest), "last_day").cast("bigint")).withColumn("_recent", -F.col("recency_days"))
    scores = {"recency_score": "_recent", "frequency_score": "invoices", "monetary_score": "revenue"}
    for score, value in scores.items():
        rows = with_smaller(rows, value, score)
    return rows.select(
        "customer_id", "recency_days", "invoices", F.col("revenue").cast("double").alias("revenue"),
        *[(F.floor(F.col(s) * 5 / F.lit(max(n, 1))) + 1).cast("bigint").alias(s) for s in scores],
    )
