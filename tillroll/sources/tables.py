"""Source tables of the warehouse, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The raw invoice table as declared: eight nullable columns, loaded by position.
RAW_INVOICES_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", LongType()),
        StructField("InvoiceDate", StringType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", DoubleType()),
        StructField("Country", StringType()),
    ]
)

COUNTRY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("iso", StringType()),
        StructField("name", StringType()),
        StructField("nicename", StringType()),
        StructField("iso3", StringType()),
        StructField("numcode", LongType()),
        StructField("phonecode", LongType()),
    ]
)

STAGED_FILES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("staged_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

LOAD_HISTORY_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("row_count", LongType()),
        StructField("row_parsed", LongType()),
        StructField("first_error_message", StringType()),
        StructField("last_load_time", TimestampNTZType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))
