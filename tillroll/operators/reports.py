"""Reports over the star schema.

Each report aggregates the fact by its foreign key first (a partial, map-side aggregation,
so the hot guest key '-1' or a best-selling product costs one row per task), and only then
joins the much smaller result with the dimension. Money is summed exactly (see
``tillroll.functions.money``) and returned as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_money, fold_case, money_total
from tillroll.functions.money import MONEY
from tillroll.operators.customers import known_sales, with_smaller
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.star import UNKNOWN_COUNTRY, fact_candidates, lookup_repeats

REPORT_CUSTOMER_COLUMNS = ["country", "iso", "total_invoices", "total_revenue"]
REPORT_PRODUCT_COLUMNS = ["product_key", "stock_code", "description", "total_quantity_sold"]
REPORT_YEAR_COLUMNS = ["year", "month", "num_invoices", "total_revenue"]

# Sort keys of the stored reports; a minus sign puts large values first.
REPORT_ORDER = {
    "report_customer_invoices": ["-total_revenue", "country", "iso"],
    "report_product_invoices": ["-total_quantity_sold", "stock_code", "description", "product_key"],
    "report_year_invoices": ["year", "month"],
}


def in_order(report: DataFrame, name: str) -> DataFrame:
    """A report's rows in its order, which a stored table doesn't keep."""
    return report.orderBy(*[F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in REPORT_ORDER[name]])


def customer_totals(fact: DataFrame) -> DataFrame:
    """Fact lines, those with an invoice number, and revenue per customer key."""
    return fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("fact_lines"), F.count("invoice_no").alias("lines"), money_total("total").alias("revenue")
    )


def report_customer_invoices(fact: DataFrame, customers: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Sale lines and revenue per customer country spelling and ISO code.

    ``total_invoices`` counts fact lines with an invoice number (not distinct invoices).
    Guests and known customers without a country fall under 'UNKNOWN'. Largest revenue
    first, then country and ISO code. ``totals`` are the fact's ``customer_totals``, if they are at hand.
    """
    per_key = customer_totals(fact) if totals is None else totals
    joined = per_key.join(customers.select("customer_key", "country", "iso"), "customer_key", "inner")
    report = joined.groupBy("country", "iso").agg(
        F.sum("lines").cast("bigint").alias("total_invoices"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    return in_order(report, "report_customer_invoices")


def report_product_invoices(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product version (code, description, price), most sold first, no limit."""
    per_key = fact.groupBy("product_key").agg(F.sum("quantity").alias("total_quantity_sold"))
    joined = per_key.join(products.select("product_key", "stock_code", "description"), "product_key", "inner")
    report = joined.select("product_key", "stock_code", "description", F.col("total_quantity_sold").cast("bigint"))
    return in_order(report, "report_product_invoices")


def _with_calendar_parts(fact: DataFrame, keys: list, calendar: DataFrame | None) -> DataFrame:
    """Fact reduced to one row per (timestamp, ``keys``...), with its year and month.

    With a ``calendar``, year and month come from joining it on ``datetime_id`` (after the
    reduction, so the join sees far fewer rows). Without one, they are computed from the
    timestamp itself: equal to the join when the calendar holds every fact timestamp, as the
    calendar built from the same staged rows does, and one shuffle cheaper.
    """
    reduced = fact.groupBy("datetime_id", *keys).agg(
        F.count("invoice_no").alias("lines"), money_total("total").alias("revenue")
    )
    if calendar is not None:
        return reduced.join(calendar.select("datetime_id", "year", "month"), "datetime_id", "inner")
    return reduced.withColumn("year", F.year("datetime_id").cast("bigint")).withColumn(
        "month", F.month("datetime_id").cast("bigint")
    )


def report_year_invoices(fact: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Distinct invoices and revenue per calendar year and month of the invoice time.

    Months without sales are absent. See ``_with_calendar_parts`` for when ``calendar`` may
    be omitted.
    """
    if calendar is None:
        joined = fact.select(
            F.year("datetime_id").cast("bigint").alias("year"),
            F.month("datetime_id").cast("bigint").alias("month"),
            "invoice_no",
            exact_money("total").alias("revenue"),
        )
    else:
        joined = _with_calendar_parts(fact, ["invoice_no"], calendar)
    report = joined.groupBy("year", "month").agg(
        F.count_distinct("invoice_no").alias("num_invoices"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    report = report.select(
        F.col("year").cast("bigint"),
        F.col("month").cast("bigint"),
        F.col("num_invoices").cast("bigint"),
        F.col("revenue").cast("double").alias("total_revenue"),
    )
    return in_order(report, "report_year_invoices")


def top_products(product_report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product versions with most units sold, ranked 1 to ``n``.

    Spark plans ``orderBy`` followed by ``limit`` as a per-task top-k, so only ``n`` rows per
    task reach the final merge.
    """
    best = product_report.orderBy(
        F.desc("total_quantity_sold"), "stock_code", "description", "product_key"
    ).limit(n)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(
            _single_window(F.desc("total_quantity_sold"), "stock_code", "description", "product_key")
        ).cast("bigint"),
    )
    return ranked.select("rank", "product_key", "stock_code", "description", "total_quantity_sold")


def _single_window(*order):
    from pyspark.sql import Window

    # Only for few rows, after a limit.
    return Window.orderBy(*order)


def revenue_by_country_month(lines: DataFrame, staged_country: DataFrame) -> DataFrame:
    """Lines, distinct invoices and revenue per customer country, ISO code and month.

    Equal to joining the fact with the customer dimension, but country and ISO code come from
    each line through the broadcast lookup, so no line is shuffled by its customer. Lines are
    summed per invoice first, which splits the months of large countries.
    """
    names = staged_country.select(fold_case("country_name").alias("name_folded"), "iso")
    # A name held by several lookup rows repeats the fact's lines as well as the dimension's members.
    names = broadcast_if_small(names.join(lookup_repeats(staged_country), "name_folded", "left").select("name_folded", "iso"))
    sales = fact_candidates(lines)
    known = F.col("customer_id").isNotNull() & F.col("country").isNotNull()
    keys = ["country", "iso", "year", "month"]
    per_invoice = (
        sales.join(names, (fold_case(sales["country"]) == names["name_folded"]) & sales["customer_id"].isNotNull(), "left")
        .select(
            F.when(known, F.col("country")).otherwise(F.lit(UNKNOWN_COUNTRY)).alias("country"),
            "iso",
            F.year("invoice_datetime").cast("bigint").alias("year"),
            F.month("invoice_datetime").cast("bigint").alias("month"),
            "invoice_no",
            "line_total",
        )
        .groupBy(*keys, "invoice_no")
        .agg(F.count("invoice_no").alias("lines"), money_total("line_total").alias("revenue"))
    )
    report = per_invoice.groupBy(*keys).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("invoice_no").cast("bigint").alias("invoices"),
        F.sum("revenue").cast(MONEY).cast("double").alias("revenue"),
    )
    return report.orderBy(*keys)


def revenue_by_customer(lines: DataFrame) -> DataFrame:
    """Lines, distinct invoices and revenue per known customer, largest revenue first.

    Counts dated and described sale lines under any country spelling; equal revenues share a rank.
    """
    per_invoice = known_sales(lines).groupBy("customer_id", "invoice_no").agg(F.count("*").alias("lines"), money_total("line_total").alias("revenue"))
    report = per_invoice.groupBy("customer_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count("invoice_no").alias("invoices"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    ranked = with_smaller(report.withColumn("_rank_by", -F.col("revenue")), "_rank_by", "_better")
    return ranked.select((F.col("_better") + 1).cast("bigint").alias("revenue_rank"), "customer_id", "lines", "invoices", F.col("revenue").cast("double").alias("revenue")).orderBy(F.desc("revenue"), "customer_id")


def cancellation_rate_by_month(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines and revenue of negative quantities beside the month's sales; a rate is null without sales."""

    def monthly(df: DataFrame, amount, name: str) -> DataFrame:
        ts = F.col("invoice_datetime")
        return df.groupBy(F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month")).agg(
            F.count("*").alias(f"{name}_lines"), money_total(amount).cast("double").alias(f"{name}_revenue")
        )

    sales = monthly(lines.where("invoice_datetime is not null and description is not null"), F.col("line_total"), "sale")
    returned = F.coalesce(-F.col("quantity") * F.col("unit_price"), F.lit(0.0))
    cancelled = monthly(staged.where("quantity < 0 and invoice_datetime is not null"), returned, "cancelled")
    both = sales.join(cancelled, ["year", "month"], "full").fillna(0)
    rates = [F.when(F.col(f"sale_{x}") != 0, F.col(f"cancelled_{x}") / F.col(f"sale_{x}")).alias(n) for x, n in (("lines", "line_rate"), ("revenue", "revenue_rate"))]
    return both.select("year", "month", "sale_lines", "sale_revenue", "cancelled_lines", "cancelled_revenue", *rates).orderBy("year", "month")
