"""Returns set against the sales they reverse.

A customer's units of one product at one price form a stack: a sale puts units on top, and a
return takes the latest ones off. How much of a sale is left in the end follows from the lowest
height that the stack reaches afterwards, so running sums and minima do the matching. Units of the
same minute are summed first, so a busy customer brings one row per product, price and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.functions.money import MONEY
from tillroll.operators.star import fact_candidates

STACK = ["customer_id", "stock_code", "unit_price"]


def matched_returns(sales: DataFrame, returned: DataFrame) -> DataFrame:
    """Units taken back: ``invoice_datetime`` of the sale (null where no sale is found), ``unit_price`` and ``units``.

    Both tables have the columns of STACK, ``invoice_datetime`` and ``quantity`` (below 0 in
    ``returned``). A return finds sales no later than itself. Nulls match nothing.
    """
    columns = [*STACK, "invoice_datetime", "quantity"]
    complete = " and ".join(f"{c} is not null" for c in columns[:-1])
    moves = (
        sales.select(*columns).unionByName(returned.select(*columns)).where(complete)
        .groupBy(*STACK, "invoice_datetime", (F.col("quantity") < 0).alias("back")).agg(F.sum("quantity").alias("units"))
    )
    in_time = Window.partitionBy(*STACK).orderBy("invoice_datetime", "back")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    from_now = in_time.rowsBetween(0, Window.unboundedFollowing)
    stacks = (
        moves.withColumn("balance", F.sum("units").over(so_far))
        .withColumn("missing", -F.least(F.lit(0), F.min("balance").over(so_far)))  # returned so far without a sale
        .withColumn("height", F.col("balance") + F.col("missing"))
        .withColumn("lowest", F.min("height").over(from_now))
        .withColumn("newly_missing", F.col("missing") - F.coalesce(F.lag("missing").over(in_time), F.lit(0)))
    )
    left = F.greatest(F.lit(0), F.col("lowest") - (F.col("height") - F.col("units")))
    found = stacks.select(
        F.when(~F.col("back"), F.col("invoice_datetime")).alias("invoice_datetime"),
        "unit_price",
        F.when(F.col("back"), F.col("newly_missing")).otherwise(F.col("units") - left).alias("units"),
    )
    unmatchable = returned.where(f"not ({complete})").select(
        F.lit(None).cast("timestamp_ntz").alias("invoice_datetime"), "unit_price", (-F.col("quantity")).alias("units")
    )
    return found.unionByName(unmatchable).where("units > 0")


def net_revenue_by_sale_month(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Gross revenue, returned units and revenue, and net revenue per month of the sale.

    Returned units that find no sale form a row without year and month.
    """
    sales = fact_candidates(lines)
    back = matched_returns(sales, staged.where("quantity < 0 and unit_price > 0"))
    no_units, no_money = F.lit(0).cast("bigint"), F.lit(0.0)
    both = sales.select("invoice_datetime", F.col("line_total").alias("gross"), no_units.alias("units"), no_money.alias("returned")).unionByName(
        back.select("invoice_datetime", no_money.alias("gross"), "units", (F.col("units") * F.col("unit_price")).alias("returned"))
    )
    month = both.groupBy(F.year("invoice_datetime").cast("bigint").alias("year"), F.month("invoice_datetime").cast("bigint").alias("month")).agg(
        money_total("gross").alias("gross"), F.sum("units").alias("returned_units"), money_total("returned").alias("returned")
    )
    return month.select(
        "year",
        "month",
        F.col("gross").cast("double").alias("gross_revenue"),
        "returned_units",
        F.col("returned").cast("double").alias("returned_revenue"),
        (F.col("gross") - F.col("returned")).cast(MONEY).cast("double").alias("net_revenue"),
    ).orderBy("year", "month")
