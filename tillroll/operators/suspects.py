"""Sale lines that look mistyped beside the rest of their product's sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.star import fact_candidates

EXACT = "decimal(30,15)"


def _as_printed(price: Column) -> Column:
    return price.cast("string").cast(EXACT)


def prices_in_force(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The sales, each with ``previous_price`` and the columns that ``products`` has for its stock code.

    That is the price of the product's latest sale before that time; the highest, if several share it. It is looked for
    in the same month, else in the latest month before it with sales. So the sales are shuffled once, a product's
    months go to different tasks, and only one row per product and month is ordered or joined by product alone.
    """
    dated = sales.withColumn("_month", F.trunc("invoice_datetime", "month"))
    months = dated.groupBy("stock_code", "_month").agg(F.max(F.struct("invoice_datetime", "unit_price"))["unit_price"].alias("_price"))
    earlier = F.lag("_price").over(Window.partitionBy("stock_code").orderBy("_month"))
    before_month = months.select("stock_code", "_month", earlier.alias("_before_month")).join(products, "stock_code")
    same_time = Window.partitionBy("stock_code", "_month").orderBy("invoice_datetime").rangeBetween(Window.currentRow, Window.currentRow)
    in_month = F.expr("""last(_price) over (partition by stock_code, _month order by invoice_datetime
        range between unbounded preceding and interval '0.000001' second preceding)""")
    joined = dated.withColumn("_price", F.max("unit_price").over(same_time)).withColumn("_in_month", in_month).join(before_month, ["stock_code", "_month"])
    return joined.withColumn("previous_price", F.coalesce("_in_month", "_before_month")).drop("_month", "_price", "_in_month", "_before_month")


def suspicious_sale_lines(lines: DataFrame, max_percent: float = 50, max_factor: float = 50) -> DataFrame:
    """Dated, described sale lines whose price differs by more than ``max_percent`` percent from the product's previous price, or whose quantity is more than ``max_factor`` times its usual one.

    The usual quantity is the smallest one that at least half of the product's lines don't exceed.
    """
    sales = fact_candidates(lines).select("invoice_no", "stock_code", "invoice_datetime", "quantity", "unit_price")
    usual = sales.groupBy("stock_code").agg(F.expr("percentile_disc(0.5) within group (order by quantity)").cast("bigint").alias("usual_quantity"))
    joined = prices_in_force(sales, usual)
    price, previous = _as_printed(F.col("unit_price")), _as_printed(F.col("previous_price"))
    percent, factor = (F.lit(Decimal(str(x))) for x in (max_percent, max_factor))
    price_suspect = F.coalesce(F.abs(price - previous) * F.lit(100).cast("decimal(3,0)") > percent * previous, F.lit(False))
    quantity_suspect = F.col("quantity").cast("decimal(19,0)") > factor * F.col("usual_quantity").cast("decimal(19,0)")
    flagged = joined.withColumn("price_suspect", price_suspect).withColumn("quantity_suspect", quantity_suspect)
    return flagged.where("price_suspect or quantity_suspect").select(*sales.columns, "previous_price", "usual_quantity", "price_suspect", "quantity_suspect")
