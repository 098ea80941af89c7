"""Why a month's revenue differs from that of the same month a year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.operators.star import fact_candidates

SHARE = "decimal(38,12)"  # exact sums of amounts that a division gave


def revenue_change_by_cause(lines: DataFrame) -> DataFrame:
    """Months with sales in the same month a year before, and how prices, volumes, new and dropped products changed their revenue.

    Lines are summed up per product and month first. Each sum then takes part twice, in its own month and
    as the year before of a later one, so that no join is needed.
    """
    sold = fact_candidates(lines).groupBy(
        "stock_code", F.year("invoice_datetime").cast("bigint").alias("year"), F.month("invoice_datetime").cast("bigint").alias("month")
    ).agg(F.sum("quantity").alias("units"), money_total("line_total").alias("revenue"))
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    now, then = F.col("later") == 0, F.col("later") == 1
    products = sold.select("*", sides).groupBy("stock_code", (F.col("year") + F.col("later")).alias("year"), "month").agg(
        F.max(F.when(now, F.col("units"))).alias("units"), F.max(F.when(now, F.col("revenue"))).alias("revenue"),
        F.max(F.when(then, F.col("units"))).alias("units_before"), F.max(F.when(then, F.col("revenue"))).alias("revenue_before"),
    )
    # What this year's units would have brought at last year's average price; null unless sold in both months.
    at_old_price = (F.col("revenue_before").cast("double") * (F.col("units") / F.col("units_before"))).cast(SHARE)
    months = products.withColumn("at_old_price", at_old_price).groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("revenue_before").alias("before"),
        F.sum(F.when(F.col("at_old_price").isNotNull(), F.col("revenue"))).alias("both_now"),
        F.sum(F.when(F.col("at_old_price").isNotNull(), F.col("revenue_before"))).alias("both_before"),
        F.sum("at_old_price").alias("at_old_price"),
        F.sum(F.when(F.col("units_before").isNull(), F.col("revenue"))).alias("new"),
        F.sum(F.when(F.col("units").isNull(), -F.col("revenue_before"))).alias("dropped"),
    ).where("revenue is not null and before is not null")

    def effect(amount):
        return F.coalesce(F.round(amount, 6).cast("double"), F.lit(0.0))

    return months.select(
        "year", "month",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("before").cast("double").alias("revenue_year_before"),
        effect(F.col("both_now") - F.col("at_old_price")).alias("price_effect"),
        effect(F.col("at_old_price") - F.col("both_before")).alias("volume_effect"),
        effect(F.col("new")).alias("new_products"),
        effect(F.col("dropped")).alias("dropped_products"),
    ).orderBy("year", "month")
