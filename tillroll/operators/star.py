"""Dimensional model: customer, product and calendar dimensions and the sales fact.

Surrogate keys are deterministic hashes of natural keys, so the same member gets the same
key in every run, and a fact line can compute its keys from its own columns. The fact is
therefore built without shuffling the lines against the dimensions: only the country lookup
(a small table whose size is checked before broadcasting) is joined, and only to repeat
lines whose country name matches several lookup rows, exactly as a join with the customer
dimension would. ``attach_dimension_keys`` keeps the join form for dimensions supplied from
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_parts, fold_case, surrogate_key, weekday_number
from tillroll.functions.keys import UNKNOWN_KEY
from tillroll.operators.joins import broadcast_if_small

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "country", "iso"]
DIM_PRODUCT_COLUMNS = ["product_key", "stock_code", "description", "price"]
DIM_DATETIME_COLUMNS = ["datetime_id", "datetime", "year", "month", "day", "hour", "minute", "weekday"]
FCT_INVOICES_COLUMNS = ["invoice_no", "datetime_id", "product_key", "customer_key", "quantity", "total"]

UNKNOWN_COUNTRY = "UNKNOWN"


def customer_key(customer_id="customer_id", country="country"):
    return surrogate_key(customer_id, country)


def product_key(stock_code="stock_code", description="description", price="unit_price"):
    return surrogate_key(stock_code, description, price)


def country_lookup(staged_country: DataFrame) -> DataFrame:
    """The lookup keyed by upper-cased name: ``(name_folded, iso)``, broadcast when small."""
    lookup = staged_country.select(fold_case("country_name").alias("name_folded"), "iso")
    return broadcast_if_small(lookup)


def unknown_customer(spark) -> DataFrame:
    """The single guest member: key '-1', no customer id, country 'UNKNOWN', no ISO code."""
    return spark.range(1).select(
        F.lit(UNKNOWN_KEY).alias("customer_key"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
        F.lit(None).cast("string").alias("iso"),
    )


def dim_customer(lines: DataFrame, staged_country: DataFrame) -> DataFrame:
    """Each known (customer, country spelling) with a key and ISO code, plus the guest row.

    Spellings that differ in case or spaces are separate members; the ISO lookup ignores
    case but not spaces. A member whose name matches several lookup rows appears once per
    match. The distinct runs as a partial (map-side) aggregation, so a customer holding a
    large share of the lines sends at most one row per spelling from each task.
    """
    members = lines.where(F.col("customer_id").isNotNull()).select("customer_id", "country").distinct()
    lookup = country_lookup(staged_country)
    keyed = members.join(lookup, fold_case(members["country"]) == lookup["name_folded"], "left").select(
        customer_key().alias("customer_key"),
        members["customer_id"],
        members["country"],
        lookup["iso"],
    )
    return keyed.unionByName(unknown_customer(lines.sparkSession))


def dim_product(lines: DataFrame) -> DataFrame:
    """One keyed row per (stock code, description, price) version on valid sale lines.

    Text compares exactly and a null description is its own version; the key is hashed once
    per member, after the distinct.
    """
    versions = (
        lines.where(F.col("stock_code").isNotNull() & (F.col("unit_price") > 0))
        .select("stock_code", "description", F.col("unit_price").alias("price"))
        .distinct()
    )
    return versions.select(
        product_key(price="price").alias("product_key"), "stock_code", "description", "price"
    )


def dim_datetime(staged: DataFrame) -> DataFrame:
    """Calendar parts of every distinct parsed timestamp of all staged rows.

    Timestamps of returns and other filtered lines are included; times without an invoice
    are not.
    """
    stamps = staged.where(F.col("invoice_datetime").isNotNull()).select("invoice_datetime").distinct()
    ts = F.col("invoice_datetime")
    parts = date_parts(ts)
    return stamps.select(
        ts.alias("datetime_id"),
        ts.alias("datetime"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["hour"].alias("hour"),
        parts["minute"].alias("minute"),
        weekday_number(ts).alias("weekday"),
    )


def fact_candidates(lines: DataFrame) -> DataFrame:
    """Sale lines that can enter the fact: dated and described."""
    return lines.where(F.col("invoice_datetime").isNotNull() & F.col("description").isNotNull())


def lookup_repeats(staged_country: DataFrame) -> DataFrame:
    """Upper-cased lookup names held by several rows, with one row per holder.

    A clean lookup gives no rows. Joining lines to this (left) repeats a known customer's
    lines once per matching lookup row, as a join with the customer dimension does.
    """
    folded = staged_country.groupBy(fold_case("country_name").alias("name_folded")).agg(
        F.count(F.lit(1)).alias("holders")
    )
    return folded.where(F.col("holders") > 1).select(
        "name_folded", F.explode(F.sequence(F.lit(1), F.col("holders"))).alias("copy")
    )


def per_member(lines: DataFrame, staged_country: DataFrame) -> DataFrame:
    """The lines, repeated for known customers whose country name several lookup rows hold."""
    repeats = broadcast_if_small(lookup_repeats(staged_country))
    same = (fold_case(lines["country"]) == repeats["name_folded"]) & lines["customer_id"].isNotNull()
    return lines.join(repeats, same, "left").select(*[lines[c] for c in lines.columns])


def fct_invoices(lines: DataFrame, staged_country: DataFrame) -> DataFrame:
    """Sales fact with surrogate keys computed from each line's natural keys.

    Equal to joining the lines with the dimensions built by this module: dated lines always
    find their calendar member, described lines their product version, and a known
    customer with a country its customer member (guests and null countries take '-1').
    No shuffle of the lines is needed.
    """
    known = F.col("customer_id").isNotNull() & F.col("country").isNotNull()
    return per_member(fact_candidates(lines), staged_country).select(
        "invoice_no",
        F.col("invoice_datetime").alias("datetime_id"),
        product_key().alias("product_key"),
        F.when(known, customer_key()).otherwise(F.lit(UNKNOWN_KEY)).alias("customer_key"),
        "quantity",
        F.col("line_total").alias("total"),
    )


def attach_dimension_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Sales fact by joining the lines with supplied dimensions.

    Inner joins on the timestamp and on (code, description, price) drop undated and
    undescribed lines; a left join on (customer, country) keys the rest, with '-1' for a
    miss. Use this form when the dimensions come from elsewhere; adaptive execution chooses
    broadcast or shuffle joins from their runtime sizes.
    """
    l = lines.alias("l")
    cal = calendar.select(F.col("datetime_id"))
    prod = products.select("product_key", "stock_code", "description", "price")
    cust = customers.select("customer_key", "customer_id", "country")
    joined = (
        l.join(cal, F.col("l.invoice_datetime") == cal["datetime_id"], "inner")
        .join(
            prod,
            (F.col("l.stock_code") == prod["stock_code"])
            & (F.col("l.description") == prod["description"])
            & (F.col("l.unit_price") == prod["price"]),
            "inner",
        )
        .join(
            cust,
            (F.col("l.customer_id") == cust["customer_id"]) & (F.col("l.country") == cust["country"]),
            "left",
        )
    )
    return joined.select(
        F.col("l.invoice_no").alias("invoice_no"),
        cal["datetime_id"],
        prod["product_key"],
        F.coalesce(cust["customer_key"], F.lit(UNKNOWN_KEY)).alias("customer_key"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.line_total").alias("total"),
    )
