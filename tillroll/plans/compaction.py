"""Rewriting a stored table that many small batches have been appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import TableStore

TARGET_SIZE = 128 << 20


def month_part(year: int, month: int) -> int:
    """The part of a table laid out by month that holds a month's rows."""
    return 100 * year + month


def store_by_month(store: TableStore, name: str = "fct_invoices", time: str = "datetime_id", target_size: int = TARGET_SIZE) -> DataFrame:
    """Rewrite a table so that each file holds rows of one month, and return year, month, row_count and file_count.

    A month is dealt to as many tasks as it fills files of ``target_size``, so at most one file a month is
    smaller. The new version replaces the old one with its batches as a whole; batch ids stay known. Read a
    month with ``store.read(name, month_part(year, month))`` to leave the other months' files unread.
    """
    part = F.year(time) * 100 + F.month(time)
    rows = store.read(name)
    months = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).toPandas()  # a row per month
    months["bytes"] = months["rows"] * (store.size(name) / max(1, months["rows"].sum()))
    # A little more than the target each, as files of one month differ in size.
    months["files"] = (months["bytes"] // (1.1 * target_size)).astype(int).clip(lower=1)
    while True:
        months["first"] = months["files"].cumsum() - months["files"]
        deal = store.spark.createDataFrame(months[["part", "first", "files"]], "part int, first int, files int")
        numbered = rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(deal), part == F.col("part"))
        task = (F.col("first") + F.pmod("_row", "files")).cast("int")
        dealt = numbered.repartitionById(max(1, int(months["files"].sum())), task)
        store.replace(dealt.select(rows.columns), name, store.batches(name), part)
        sizes = store.files(name).groupBy("part").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.count_if(F.col("bytes") < target_size).alias("small"))
        months = sizes.toPandas()
        many = months["small"] > 1
        if not many.any():
            break
        # Larger files compress better than the small ones that the first estimate goes by.
        fewer = (months["bytes"] // (1.1 * target_size)).clip(upper=months["files"] - 1, lower=1).astype(int)
        months["files"] = months["files"].where(~many, fewer)
        rows = store.read(name)
    year, month = F.floor(F.col("part") / 100), F.col("part") % 100
    return sizes.select(year.cast("bigint").alias("year"), month.cast("bigint").alias("month"), F.col("rows").alias("row_count"), F.col("files").alias("file_count")).orderBy("year", "month")
