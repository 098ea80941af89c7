"""Gaps in the sequence of invoice numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import OUTER_SPACE

BITS = 15  # numbers are ordered in blocks of 2 to this power, so no task sorts more


def invoice_numbers(staged: DataFrame) -> DataFrame:
    """Each number that an invoice carries, whatever its letter and leading zeros, with its earliest and latest time."""
    text = F.trim("invoice_no", F.lit(OUTER_SPACE))
    number = F.when(text.rlike(r"^[A-Za-z]?[0-9]{1,18}\z"), F.regexp_extract(text, "[0-9]+", 0)).cast("bigint")
    return staged.select(number.alias("number"), "invoice_datetime").where("number is not null").groupBy("number").agg(
        F.min("invoice_datetime").alias("earliest"), F.max("invoice_datetime").alias("latest")
    )


def missing_numbers(numbers: DataFrame) -> DataFrame:
    """The runs of numbers that nothing carries, with the latest time before and the earliest after each.

    Neighbours are found within blocks of numbers, then between the first and last number of each block
    within larger blocks, and so on until one block holds all; no step orders all numbers in one task.
    """
    spans = numbers.select(F.struct("number", "earliest").alias("first"), F.struct("number", "latest").alias("last"))
    found = []
    for level in range(1, 5):
        block = F.shiftright("first.number", level * BITS)
        following = F.lead("first").over(Window.partitionBy(block).orderBy("first.number"))
        found.append(spans.select("last", following.alias("next")).where(F.col("next.number") > F.col("last.number") + 1))
        spans = spans.groupBy(block.alias("block")).agg(F.min_by("first", "first.number").alias("first"), F.max_by("last", "last.number").alias("last"))
    return reduce(DataFrame.unionAll, found).select(
        (F.col("last.number") + 1).alias("first_missing"),
        (F.col("next.number") - 1).alias("last_missing"),
        (F.col("next.number") - F.col("last.number") - 1).alias("invoices_missing"),
        F.col("last.latest").alias("last_before"),
        F.col("next.earliest").alias("first_after"),
    )
