"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every linked id but the smallest ones themselves.

    links: columns a and b. Every round hangs each id's neighbours below the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars are left. Minima are summed up
    before they are shuffled, and the joins can be split, so a large component needs no large task.
    """
    a, b = F.col("u"), F.col("v")
    stars = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(a > b).distinct())
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == mark or not now[0]:
            return stars.select(a.alias("id"), b.alias("component"))
        mark = now
        both = stars.unionByName(stars.select(b.alias("u"), a.alias("v")))
        least = saved(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        larger = saved(stars.select(b.alias("u"), a.alias("v")).join(least, "u").select(b.alias("u"), F.col("m").alias("v")).distinct())
        least = saved(larger.groupBy("u").agg(F.min("v").alias("m")))
        smaller = larger.join(least, "u").where(F.col("v") != F.col("m")).select(b.alias("u"), F.col("m").alias("v"))
        stars = saved(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
