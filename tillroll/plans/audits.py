"""Profiles, audits and approximate reports over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tillroll.functions import exact_money, money_total
from tillroll.functions.money import MONEY
from tillroll.operators import profiles
from tillroll.operators.approx import approx_distinct_by
from tillroll.plans.star import RetailStar
from tillroll.sources.tables import scan_table


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values per raw invoice column."""
    return profiles.raw_null_profile(scan_table(spark, source_dir, "raw_invoices"))


def repeated_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice rows present more than once."""
    return profiles.repeated_raw_lines(scan_table(spark, source_dir, "raw_invoices"))


def customers_with_many_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding several country spellings."""
    return profiles.customers_with_many_countries(RetailStar.from_folder(spark, source_dir).lines)


def multi_version_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock codes with several description or price versions."""
    return profiles.multi_version_products(RetailStar.from_folder(spark, source_dir).dim_product)


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys without a dimension member (empty for a star built here)."""
    s = RetailStar.from_folder(spark, source_dir)
    return profiles.fact_orphan_keys(s.fact, s.dim_customer, s.dim_product, s.dim_datetime)


def invoice_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice dates per accepted layout, with how many parse."""
    return profiles.invoice_date_formats(scan_table(spark, source_dir, "raw_invoices"))


def country_name_case_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup names equal when case is ignored."""
    return profiles.country_name_case_clashes(scan_table(spark, source_dir, "country"))


def unparsed_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date texts that give no timestamp."""
    return profiles.unparsed_invoice_dates(scan_table(spark, source_dir, "raw_invoices"))


def unmatched_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer country spellings without an ISO code."""
    s = RetailStar.from_folder(spark, source_dir)
    return profiles.unmatched_countries(s.lines, s.dim_customer)


def fact_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lines that never reach the fact, by reason and month."""
    return profiles.fact_drop_audit(RetailStar.from_folder(spark, source_dir).lines)


RECONCILIATION_SCHEMA = StructType(
    [
        StructField("staged_rows", LongType()),
        StructField("valid_lines", LongType()),
        StructField("no_date_lines", LongType()),
        StructField("no_description_lines", LongType()),
        StructField("fact_rows", LongType()),
        StructField("fact_revenue", DoubleType()),
        StructField("country_revenue", DoubleType()),
        StructField("month_revenue", DoubleType()),
    ]
)


def reconcile(s: RetailStar) -> DataFrame:
    """One row: lines lost on the way to the fact, and revenue totals that must agree.

    Each figure is one aggregate; the single row is assembled on the driver from them.
    """
    staged = s.staged.agg(F.count(F.lit(1))).first()[0]
    lines = s.lines.agg(
        F.count(F.lit(1)),
        F.count_if(F.col("invoice_datetime").isNull()),
        F.count_if(F.col("invoice_datetime").isNotNull() & F.col("description").isNull()),
    ).first()
    fact = s.fact.agg(F.count(F.lit(1)), money_total("total").cast("double")).first()
    country = s.report_customer.agg(money_total("total_revenue").cast("double")).first()[0]
    month = s.report_year.agg(money_total("total_revenue").cast("double")).first()[0]
    row = (staged, lines[0], lines[1], lines[2], fact[0], fact[1], country, month)
    return s.raw_invoices.sparkSession.createDataFrame([row], RECONCILIATION_SCHEMA)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation of the staged rows, lines, fact and report revenues."""
    return reconcile(RetailStar.from_folder(spark, source_dir))


def approx_invoices_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month with a sketch-based distinct invoice count (exact below 1,000)."""
    s = RetailStar.from_folder(spark, source_dir)
    # The calendar comes from the same staged rows, so year and month are read from the
    # fact's timestamp instead of joining it.
    dated = s.fact.select(
        F.year("datetime_id").cast("bigint").alias("year"),
        F.month("datetime_id").cast("bigint").alias("month"),
        "invoice_no",
        exact_money("total").alias("revenue"),
    )
    report = approx_distinct_by(
        dated,
        ["year", "month"],
        "invoice_no",
        "num_invoices_approx",
        [F.sum("revenue").cast(MONEY).cast("double").alias("total_revenue")],
    )
    return report.select(
        F.col("year").cast("bigint"), F.col("month").cast("bigint"), "num_invoices_approx", "total_revenue"
    ).orderBy("year", "month")


def approx_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct known customers (sketch-based, exact below 1,000) and revenue per country spelling."""
    lines = RetailStar.from_folder(spark, source_dir).lines.where(F.col("customer_id").isNotNull())
    report = approx_distinct_by(
        lines,
        ["country"],
        "customer_id",
        "customers_approx",
        [
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            money_total("line_total").cast("double").alias("revenue"),
        ],
    )
    return report.select("country", "customers_approx", "lines", "revenue")
