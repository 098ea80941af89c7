"""How reported revenue changed after the fact, as invoice files arrived late or were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.operators.staging import is_valid_sale, stage_invoices
from tillroll.sources.staged import distinct_uploads, parse_records, split_records

UPLOAD = ["file_name", "staged_at"]


def upload_sales(staged_files: DataFrame) -> DataFrame:
    """Revenue per upload, sales month and invoice, and whether malformed records are among them; what is no sale has no month."""
    parsed = parse_records(split_records(distinct_uploads(staged_files)))
    staged = stage_invoices(parsed, carried=[*UPLOAD, "malformed"])
    sale = F.coalesce(is_valid_sale() & F.col("invoice_datetime").isNotNull() & F.col("description").isNotNull(), F.lit(False))
    month = F.when(sale, F.trunc("invoice_datetime", "month"))
    return staged.groupBy(*UPLOAD, month.alias("sales_month"), F.when(sale, F.col("invoice_no")).alias("invoice_no")).agg(
        money_total(F.when(sale, F.col("quantity") * F.col("unit_price"))).alias("revenue"), F.max("malformed").alias("malformed")
    )


def revenue_restatements(staged_files: DataFrame, sales: DataFrame) -> DataFrame:
    """Each day on which a sales month's invoices or revenue changed, with the new figures and the changes.

    ``sales`` is what ``upload_sales`` gives. An upload without malformed records counts from its day until the
    day of the next such upload of its name. An invoice that several uploads hold counts once, for as
    long as one of them counts.
    """
    bad = sales.where("malformed").select(*UPLOAD).distinct()
    next_day = F.lead(F.to_date("staged_at")).over(Window.partitionBy("file_name").orderBy("staged_at"))
    held = (
        staged_files.select(*UPLOAD).distinct().join(bad, UPLOAD, "left_anti")
        .select(*UPLOAD, F.to_date("staged_at").alias("from_day"), next_day.alias("to_day"))
        .where("to_day is null or from_day < to_day")
    )
    ends = F.explode(F.array(F.struct(F.col("from_day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("sign"))))
    moves = (
        sales.where("sales_month is not null").join(held, UPLOAD)
        .select("sales_month", "invoice_no", "revenue", ends.alias("end")).where("end.day is not null")
        .groupBy("sales_month", "invoice_no", F.col("end.day").alias("day"))
        .agg(F.sum("end.sign").alias("copies"), F.sum(F.col("revenue") * F.col("end.sign")).cast("decimal(38,6)").alias("revenue"))
    )
    history = Window.partitionBy("sales_month", "invoice_no").orderBy("day")
    copies = F.sum("copies").over(history)  # uploads that hold the invoice from this day on
    seen = moves.withColumn("now", copies).withColumn("before", F.col("now") - F.col("copies"))
    appears = F.when(F.col("invoice_no").isNotNull(), (F.col("now") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")).otherwise(F.lit(0))
    changes = seen.groupBy("sales_month", "day").agg(F.sum(appears).alias("invoices"), F.sum("revenue").cast("decimal(38,6)").alias("revenue")).where("invoices != 0 or revenue != 0")
    so_far = Window.partitionBy("sales_month").orderBy("day")
    return changes.select(
        F.col("day").alias("reported_on"),
        F.year("sales_month").cast("bigint").alias("year"),
        F.month("sales_month").cast("bigint").alias("month"),
        F.sum("invoices").over(so_far).alias("num_invoices"),
        F.sum("revenue").over(so_far).cast("double").alias("total_revenue"),
        F.col("invoices").alias("invoices_change"),
        F.col("revenue").cast("double").alias("revenue_change"),
    )
