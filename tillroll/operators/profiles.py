"""Profiles and audits of the raw data and the star schema.

These explain where rows go: null and blank values, repeated lines, date texts that do not
parse, country spellings without an ISO code, customers under several spellings, products
with several versions, lines that never reach the fact, and keys that miss their dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import OUTER_SPACE
from tillroll.functions import date_form_name, fold_case, money_total, normalize_timestamps
from tillroll.functions.money import MONEY
from tillroll.operators.staging import is_valid_sale
from tillroll.sources.staged import RAW_COLUMNS


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls, blank texts and distinct non-null values of each raw column.

    Counts come from one fused aggregation. Distinct values come from one grouped pass
    over (column, value) pairs, pre-aggregated in each task, rather than one exact distinct
    per column.
    """
    types = dict(raw.dtypes)
    cols = [c for c in RAW_COLUMNS if c in types] + [c for c in raw.columns if c not in RAW_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if types[c] == "string":
            aggs.append(F.count_if(F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"^\s+$", "") == "")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    counts = raw.agg(*aggs)
    per_column = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").alias("rows"),
                        F.col(f"n{i}").alias("nulls"),
                        F.col(f"b{i}").alias("blanks"),
                        F.lit(i).alias("position"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    pairs = raw.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
            )
        )
    ).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    return (
        per_column.join(distinct, "column_name", "left")
        .select(
            "column_name",
            F.col("rows").cast("bigint"),
            F.col("nulls").cast("bigint"),
            F.col("blanks").cast("bigint"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def repeated_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once, identical in all eight columns, with their copies."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _distinct_with_null(c: str):
    """Distinct values of ``c``, counting null as one more value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def customers_with_many_countries(lines: DataFrame) -> DataFrame:
    """Known customers seen under two or more country spellings (null counts as one)."""
    known = lines.where(F.col("customer_id").isNotNull())
    # One row per (customer, spelling) first, so a customer with many lines stays cheap.
    per_spelling = known.groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("country").isNull()).alias("n_null")
    )
    return (
        per_spelling.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("spellings"),
            F.sum("n").cast("bigint").alias("lines"),
            F.sum("n_null").cast("bigint").alias("null_country_lines"),
        )
        .where(F.col("spellings") >= 2)
    )


def multi_version_products(products: DataFrame) -> DataFrame:
    """Stock codes with two or more (description, price) versions in the product dimension."""
    return (
        products.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            _distinct_with_null("description").cast("bigint").alias("descriptions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("versions") >= 2)
    )


def fact_orphan_keys(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact key values absent from their dimension, per key column, with the rows holding them.

    The fact is reduced to one row per key value (partial aggregation) before each anti join.
    """
    parts = []
    for column, dim in (("customer_key", customers), ("product_key", products), ("datetime_id", calendar)):
        per_value = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        keys = dim.select(column).where(F.col(column).isNotNull()).distinct()
        orphans = per_value.join(keys, column, "left_anti")
        parts.append(
            orphans.select(
                F.lit(column).alias("key_column"),
                F.col(column).cast("string").alias("key_value"),
                F.col("rows").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def invoice_date_formats(raw: DataFrame) -> DataFrame:
    """Rows per accepted date layout ('none' if no layout, 'null' for null), parsed and padded."""
    text = F.col("InvoiceDate").cast("string")
    form = F.when(text.isNull(), F.lit("null")).otherwise(F.coalesce(date_form_name(text), F.lit("none")))
    padded = text.isNotNull() & (F.trim(text, F.lit(OUTER_SPACE)) != text)
    rows = raw.select(form.alias("form"), normalize_timestamps(text).isNotNull().alias("parsed"), padded.alias("padded"))
    return rows.groupBy("form").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if("parsed").cast("bigint").alias("parsed"),
        F.count_if("padded").cast("bigint").alias("padded"),
    )


def country_name_case_clashes(country: DataFrame) -> DataFrame:
    """Upper-cased lookup names held by two or more rows, with their ids ascending."""
    return (
        country.groupBy(fold_case("name").alias("folded_name"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sort_array(F.collect_list(F.col("id").cast("bigint"))).alias("ids"),
        )
        .where(F.col("rows") >= 2)
    )


def unparsed_invoice_dates(raw: DataFrame) -> DataFrame:
    """Raw date texts that parse to no timestamp, with their lines and valid sale lines."""
    typed = raw.select(
        F.col("InvoiceDate").cast("string").alias("invoice_date"),
        normalize_timestamps(F.col("InvoiceDate").cast("string")).alias("invoice_datetime"),
        F.col("Quantity").cast("bigint").alias("quantity"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        F.col("StockCode").cast("string").alias("stock_code"),
    )
    return (
        typed.where(F.col("invoice_datetime").isNull())
        .groupBy("invoice_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(F.coalesce(is_valid_sale(), F.lit(False))).cast("bigint").alias("valid_lines"),
        )
    )


def unmatched_countries(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Country spellings of customer members without an ISO code: customers, lines, revenue.

    Lines are reduced to one row per member before meeting the dimension; a null country
    matches the member with a null country.
    """
    per_member = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("lines"), money_total("line_total").alias("revenue"))
    )
    members = (
        customers.where((F.col("customer_key") != "-1") & F.col("iso").isNull())
        .select("customer_id", "country")
        .distinct()
    )
    joined = members.join(
        per_member,
        (members["customer_id"] == per_member["customer_id"]) & members["country"].eqNullSafe(per_member["country"]),
        "left",
    )
    return joined.groupBy(members["country"].alias("country")).agg(
        F.count_distinct(members["customer_id"]).cast("bigint").alias("customers"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).cast("double").alias("revenue"),
    )


def fact_drop_audit(lines: DataFrame) -> DataFrame:
    """Valid sale lines that never reach the fact, by reason and month, with their revenue."""
    dropped = lines.where(F.col("invoice_datetime").isNull() | F.col("description").isNull())
    no_date = F.col("invoice_datetime").isNull()
    return (
        dropped.select(
            F.when(no_date, F.lit("no_date")).otherwise(F.lit("no_description")).alias("reason"),
            F.year("invoice_datetime").cast("bigint").alias("year"),
            F.month("invoice_datetime").cast("bigint").alias("month"),
            "invoice_no",
            "line_total",
        )
        .groupBy("reason", "year", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
            money_total("line_total").cast("double").alias("revenue"),
        )
    )
