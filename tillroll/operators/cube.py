"""Sales by country, month and product, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.functions.money import MONEY
from tillroll.operators.star import UNKNOWN_COUNTRY, fact_candidates, per_member

DIMENSIONS = [["country"], ["year", "month"], ["stock_code"]]


#: Lines that one task takes apart into all subsets; its memory follows from them.
TASK_LINES = 100_000


def sales_cube(lines: DataFrame, staged_country: DataFrame, about_lines: int = 0) -> DataFrame:
    """Lines, distinct invoices, units and revenue for every combination of values of each subset of the dimensions; null means all.

    Each invoice's lines meet in one task, which sums them per invoice in every subset; only sums are shuffled again.
    ``about_lines``, how many lines there may be, sets the number of tasks.
    """
    sales = per_member(fact_candidates(lines), staged_country)
    known = F.col("customer_id").isNotNull() & F.col("country").isNotNull()
    rows = sales.select(
        F.when(known, F.col("country")).otherwise(F.lit(UNKNOWN_COUNTRY)).alias("country"),
        F.year("invoice_datetime").cast("bigint").alias("year"),
        F.month("invoice_datetime").cast("bigint").alias("month"),
        "stock_code",
        "invoice_no",
        "quantity",
        "line_total",
    )
    keys = [c for d in DIMENSIONS for c in d]
    subsets = [[c for d in own for c in d] for n in range(len(DIMENSIONS) + 1) for own in combinations(DIMENSIONS, n)]
    # Lines without an invoice number count for no invoice, so they need not meet.
    meet = F.when(F.col("invoice_no").isNotNull(), F.xxhash64("invoice_no")).otherwise(F.xxhash64("stock_code", "quantity", "line_total"))
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), about_lines // TASK_LINES)
    sums = [F.count("*").alias("lines"), F.sum("quantity").alias("units"), money_total("line_total").alias("revenue")]
    finest = rows.withColumn("_meet", meet).repartition(tasks, "_meet").groupBy("_meet", "invoice_no", *keys).agg(*sums)
    sums = [F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue")]
    values = [F.struct(F.lit(i).alias("subset"), *[(F.col(c) if c in s else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in keys]) for i, s in enumerate(subsets)]
    keys = ["subset", *keys]
    per_invoice = finest.select("_meet", "invoice_no", "lines", "units", "revenue", F.inline(F.array(*values))).groupBy("_meet", "invoice_no", *keys).agg(*sums)
    cube = per_invoice.groupBy(*keys).agg(F.count("invoice_no").alias("num_invoices"), *sums)
    return cube.select(*keys[1:], "lines", "num_invoices", "units", F.col("revenue").cast("double").alias("revenue"))
