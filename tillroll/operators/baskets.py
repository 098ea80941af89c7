"""Products that share invoices.

A pair can only be frequent if both products are, and few products are: if each must be on p percent of all
invoices, there are at most 100 / p times as many as an invoice has products on average. Only these are
paired, so a wholesale order with thousands of products costs a bounded number of pairs.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small


def products_bought_together(lines: DataFrame, min_percent: float = 1) -> DataFrame:
    """Pairs of stock codes on at least ``min_percent`` percent of all invoices, with support, confidence and lift."""
    baskets = lines.where("invoice_no is not null").select("invoice_no", "stock_code").distinct()
    total = baskets.select("invoice_no").distinct().count()
    least = max(1, ceil(Fraction(str(min_percent)) * total / 100))
    often = baskets.groupBy("stock_code").agg(F.count("*").alias("held")).where(F.col("held") >= least)
    often = broadcast_if_small(often)
    kept = baskets.join(often, "stock_code")
    a, b = (kept.select("invoice_no", F.col("stock_code").alias(f"stock_code_{x}"), F.col("held").alias(f"held_{x}")) for x in "ab")
    pairs = a.join(b, "invoice_no").where("stock_code_a < stock_code_b").groupBy("stock_code_a", "stock_code_b", "held_a", "held_b")
    n, all_ = F.col("invoices"), F.lit(float(total))
    return pairs.agg(F.count("*").alias("invoices")).where(n >= least).select(
        "stock_code_a",
        "stock_code_b",
        "invoices",
        (n / all_).alias("support"),
        (n / F.col("held_a")).alias("confidence_a_to_b"),
        (n / F.col("held_b")).alias("confidence_b_to_a"),
        (n / all_ / (F.col("held_a") / all_ * (F.col("held_b") / all_))).alias("lift"),
    )
