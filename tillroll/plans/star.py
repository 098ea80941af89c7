"""The star schema and its reports, built from the raw invoice and country tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import articles, baskets, changes, cube, customers, periods, reports, returns, staging, star, stock, suspects
from tillroll.sources.store import TableStore, open_store
from tillroll.sources.tables import scan_table

STAR_TABLES = ["dim_customer", "dim_product", "dim_datetime", "fct_invoices"]
REPORT_TABLES = ["report_customer_invoices", "report_product_invoices", "report_year_invoices"]


class RetailStar:
    """Lazily built views of one retail dataset: staging, dimensions, fact and reports.

    Nothing runs until a DataFrame is used; every view is a plan over the two raw tables,
    so Catalyst prunes each scan to the columns that view needs.
    """

    def __init__(self, raw_invoices: DataFrame, country: DataFrame):
        self.raw_invoices = raw_invoices
        self.country = country

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "RetailStar":
        return cls(scan_table(spark, source_dir, "raw_invoices"), scan_table(spark, source_dir, "country"))

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_invoices(self.raw_invoices)

    @cached_property
    def staged_country(self) -> DataFrame:
        return staging.stage_country(self.country)

    @cached_property
    def lines(self) -> DataFrame:
        return staging.invoice_lines(self.staged)

    @cached_property
    def undated_lines(self) -> DataFrame:
        """The sale lines for tables that need no date."""
        return staging.invoice_lines(staging.stage_invoices(self.raw_invoices, dated=False))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.undated_lines, self.staged_country)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.undated_lines)

    @cached_property
    def dim_datetime(self) -> DataFrame:
        return star.dim_datetime(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fct_invoices(self.lines, self.staged_country)

    @cached_property
    def customer_totals(self) -> DataFrame:
        return reports.customer_totals(self.fact)

    @cached_property
    def report_customer(self) -> DataFrame:
        return reports.report_customer_invoices(self.fact, self.dim_customer, self.customer_totals)

    @cached_property
    def report_product(self) -> DataFrame:
        return reports.report_product_invoices(self.fact, self.dim_product)

    @cached_property
    def report_year(self) -> DataFrame:
        # The calendar is built from the same staged rows, so it holds every fact timestamp
        # and year and month can be read from the timestamp without joining it.
        return reports.report_year_invoices(self.fact)


def write_star(store: TableStore, s: RetailStar, merged: Iterable[str] = ()) -> None:
    """Register the staged views and write the three dimensions and the fact, each in full.

    ``merged`` names the batches whose lines ``s`` already holds, so that merging one of them
    again changes nothing.
    """
    merged = list(merged)
    s.staged.createOrReplaceTempView("stage_invoices")
    s.staged_country.createOrReplaceTempView("stage_country")
    s.lines.createOrReplaceTempView("invoice_lines")
    store.replace(s.dim_customer, "dim_customer", merged)
    store.replace(s.dim_product, "dim_product", merged)
    store.replace(s.dim_datetime, "dim_datetime", merged)
    store.replace(s.fact, "fct_invoices", merged)


def write_reports(store: TableStore) -> None:
    """Rebuild the three reports from the stored star tables, each replaced in full."""
    fact = store.read("fct_invoices")
    store.replace(reports.report_customer_invoices(fact, store.read("dim_customer")), "report_customer_invoices")
    store.replace(reports.report_product_invoices(fact, store.read("dim_product")), "report_product_invoices")
    store.replace(reports.report_year_invoices(fact, store.read("dim_datetime")), "report_year_invoices")


def stage_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoices renamed, cast and date-parsed; one row per raw row."""
    return RetailStar.from_folder(spark, source_dir).staged


def stage_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country lookup renamed and cast."""
    return RetailStar.from_folder(spark, source_dir).staged_country


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sale lines with their line totals."""
    return RetailStar.from_folder(spark, source_dir).lines


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with the guest member; written as a table."""
    return open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).dim_customer, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: one row per (code, description, price) version; written as a table."""
    return open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).dim_product, "dim_product")


def dim_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension of all parsed invoice timestamps; written as a table."""
    return open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).dim_datetime, "dim_datetime")


def fct_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed by customer, product and timestamp; written as a table."""
    return open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).fact, "fct_invoices")


def report_customer_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per customer country and ISO code, largest revenue first; written as a table."""
    stored = open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).report_customer, "report_customer_invoices")
    return reports.in_order(stored, "report_customer_invoices")


def report_product_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per product version, most sold first; written as a table."""
    stored = open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).report_product, "report_product_invoices")
    return reports.in_order(stored, "report_product_invoices")


def report_year_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct invoices and revenue per year and month; written as a table."""
    stored = open_store(spark, source_dir).replace(RetailStar.from_folder(spark, source_dir).report_year, "report_year_invoices")
    return reports.in_order(stored, "report_year_invoices")


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product versions, ranked."""
    return reports.top_products(RetailStar.from_folder(spark, source_dir).report_product, n)


def revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, invoices and revenue per customer country and month."""
    s = RetailStar.from_folder(spark, source_dir)
    return reports.revenue_by_country_month(s.lines, s.staged_country)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers by revenue, to find the wholesale accounts."""
    return reports.revenue_by_customer(RetailStar.from_folder(spark, source_dir).lines)


def cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each month's sales is cancelled or written off."""
    star_ = RetailStar.from_folder(spark, source_dir)
    return reports.cancellation_rate_by_month(star_.lines, star_.staged)


def net_revenue_by_sale_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales less what customers later returned of them."""
    star_ = RetailStar.from_folder(spark, source_dir)
    return returns.net_revenue_by_sale_month(star_.lines, star_.staged)


def customer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers won in a month come back in later months, and what they spend."""
    return customers.retention_by_cohort(RetailStar.from_folder(spark, source_dir).lines)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers scored on how recently, how often and for how much they bought."""
    activity = customers.activity(RetailStar.from_folder(spark, source_dir).lines)
    return customers.rfm_scores(open_store(spark, source_dir).replace(activity, "customer_activity"))


def products_bought_together(spark: SparkSession, source_dir: str, min_percent: float = 1) -> DataFrame:
    """Pairs of products that often share an invoice, for bundles and recommendations."""
    return baskets.products_bought_together(RetailStar.from_folder(spark, source_dir).undated_lines, min_percent)


def suspicious_sale_lines(spark: SparkSession, source_dir: str, max_percent: float = 50, max_factor: float = 50) -> DataFrame:
    """Sale lines whose price or quantity looks mistyped."""
    return suspects.suspicious_sale_lines(RetailStar.from_folder(spark, source_dir).lines, max_percent, max_factor)


def active_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, invoices and revenue of every run of months, from stored monthly summaries."""
    summaries = periods.monthly_summaries(RetailStar.from_folder(spark, source_dir).lines)
    return periods.active_by_period(open_store(spark, source_dir).replace(summaries, "monthly_summaries")).orderBy("from_month", "to_month")


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by country, month and product with every subtotal, written as a table."""
    s = RetailStar.from_folder(spark, source_dir)
    return open_store(spark, source_dir).replace(cube.sales_cube(s.lines, s.staged_country, s.raw_invoices.count()), "sales_cube")


def best_sellers_by_article(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles by units sold, with all their prices, spellings and stock codes taken together."""
    return articles.best_sellers_by_article(RetailStar.from_folder(spark, source_dir).lines, open_store(spark, source_dir, "articles"))


def revenue_change_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue change against a year before, by prices, volumes, new and dropped products."""
    return changes.revenue_change_by_cause(RetailStar.from_folder(spark, source_dir).lines)


def reorder_levels(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The stock of each product that covers the next four weeks' sales nine times out of ten."""
    return stock.reorder_levels(RetailStar.from_folder(spark, source_dir).lines, as_of)
