"""Staging layer: typed, renamed views of the raw tables, and the valid sale lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import normalize_timestamps, round_to_long

STAGED_INVOICE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_datetime",
    "unit_price",
    "customer_id",
    "country",
]


def stage_invoices(raw: DataFrame, dated: bool = True, carried: Iterable[str] = ()) -> DataFrame:
    """Rename and cast the raw invoice columns and parse the invoice date; drops no row.

    Column names of the raw table are matched ignoring case. Without ``dated``, the date is left out:
    Spark parses it even where no later step uses it. ``carried`` names further columns to keep.
    """
    # Through explode, so that filters on the date don't parse it a second time.
    parsed = F.explode(F.array(normalize_timestamps(F.col("InvoiceDate").cast("string")))).alias("invoice_datetime")
    date = [parsed] if dated else []
    return raw.select(
        F.col("InvoiceNo").cast("string").alias("invoice_no"),
        F.col("StockCode").cast("string").alias("stock_code"),
        F.col("Description").cast("string").alias("description"),
        F.col("Quantity").cast("bigint").alias("quantity"),
        *date,
        F.col("UnitPrice").cast("double").alias("unit_price"),
        round_to_long(F.col("CustomerID").cast("double")).alias("customer_id"),
        F.col("Country").cast("string").alias("country"),
        *carried,
    )


def stage_country(country: DataFrame) -> DataFrame:
    """Rename and cast the country lookup columns."""
    return country.select(
        F.col("id").cast("bigint").alias("country_id"),
        F.col("iso").cast("string").alias("iso"),
        F.col("name").cast("string").alias("country_name"),
        F.col("nicename").cast("string").alias("country_nicename"),
        F.col("iso3").cast("string").alias("iso3"),
        F.col("numcode").cast("bigint").alias("numcode"),
        F.col("phonecode").cast("bigint").alias("phonecode"),
    )


def is_valid_sale():
    """Predicate of a sale line: positive quantity and price and a stock code.

    A null quantity or price drops the row. Returns are recognised by the sign of the
    quantity only, so a cancellation number with a positive quantity stays.
    """
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0) & F.col("stock_code").isNotNull()


def valid_sales(staged: DataFrame) -> DataFrame:
    """Staged rows that are sale lines."""
    return staged.where(is_valid_sale())


def invoice_lines(staged: DataFrame) -> DataFrame:
    """Valid sale lines with ``line_total``, the unrounded product of quantity and price."""
    return valid_sales(staged).withColumn("line_total", F.col("quantity") * F.col("unit_price"))
