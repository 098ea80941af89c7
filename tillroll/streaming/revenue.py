"""Running revenue by month from invoice lines arriving as a stream.

The stream is staged and filtered like the batch fact, then aggregated per
(year, month, invoice) in Spark's fault-tolerant state store, with no lateness cut-off, so
a late invoice still updates its own month. In update mode each micro-batch emits the
invoices it touched with their cumulative totals, which are appended to an invoice-level table
(a replayed batch replaces its own rows). Once the stream has caught up, the monthly result table
is written from the latest total of each invoice: distinct invoices and exact revenue per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_money
from tillroll.functions.money import MONEY
from tillroll.operators.staging import invoice_lines, stage_invoices
from tillroll.operators.star import fact_candidates
from tillroll.sources.store import TableStore, open_store
from tillroll.streaming.sources import checkpoint_location, stream_table

INVOICE_TOTALS = "stream_invoice_totals"
RESULT = "stream_revenue_by_month"
KEYS = ["year", "month", "invoice_no"]


def invoice_amounts(raw: DataFrame) -> DataFrame:
    """Fact-eligible lines as (year, month, invoice_no, amount), amounts rounded exactly."""
    lines = fact_candidates(invoice_lines(stage_invoices(raw)))
    return lines.select(
        F.year("invoice_datetime").cast("bigint").alias("year"),
        F.month("invoice_datetime").cast("bigint").alias("month"),
        "invoice_no",
        exact_money("line_total").alias("amount"),
    )


def monthly(invoices: DataFrame) -> DataFrame:
    return (
        invoices.groupBy("year", "month")
        .agg(
            F.count("invoice_no").cast("bigint").alias("num_invoices"),
            F.sum("revenue").cast(MONEY).cast("double").alias("total_revenue"),
        )
        .orderBy("year", "month")
    )


def record_updates(store: TableStore, updates: DataFrame, batch_id: int) -> None:
    """Append the touched invoices' new totals; a repeated batch replaces its own rows."""
    store.append(updates.withColumn("batch", F.lit(batch_id).cast("bigint")), INVOICE_TOTALS, f"{batch_id:012d}")


def current_totals(store: TableStore) -> DataFrame:
    """The latest total of every invoice."""
    return store.read(INVOICE_TOTALS).groupBy(*KEYS).agg(F.max_by("revenue", "batch").alias("revenue"))


def stream_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the running-revenue stream over the raw invoice table until caught up; return the result."""
    store = open_store(spark, source_dir)
    amounts = invoice_amounts(stream_table(spark, source_dir, "raw_invoices"))
    per_invoice = amounts.groupBy(*KEYS).agg(F.sum("amount").cast(MONEY).alias("revenue"))
    query = (
        per_invoice.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: record_updates(store, df, i))
        .option("checkpointLocation", checkpoint_location(store.root, "stream_revenue_by_month"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.replace(monthly(current_totals(store)), RESULT).orderBy("year", "month")
