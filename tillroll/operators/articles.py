"""Articles: stock codes whose descriptions say the same, but for spelling.

Two texts that differ in one replaced character are equal without the character at that place; where one has a
character more, it equals the other without it. So alike texts meet as equal keys, and no two texts are ever compared
that aren't alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money_total
from tillroll.functions.money import MONEY
from tillroll.operators.customers import with_smaller
from tillroll.operators.groups import smallest_reachable
from tillroll.operators.star import fact_candidates
from tillroll.sources.store import TableStore

#: Shorter texts must be equal to be alike.
LEAST_LENGTH = 10


def plain_text(description: Column) -> Column:
    """Upper case, with single spaces inside and none outside."""
    return F.trim(F.regexp_replace(F.upper(description), r"(?U)\s+", " "))


def _same(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("h"), F.hash(text).alias("g"))


def alike_codes(sales: DataFrame, store: TableStore) -> DataFrame:
    """Links a and b between stock codes with alike descriptions; enough of them to connect all that are alike.

    Few texts give many keys, so the texts are dealt to all tasks first, and the keys are stored to be made only once.
    """
    texts = sales.select("stock_code", plain_text(F.col("description")).alias("text")).where("text != ''").distinct()
    first = texts.groupBy("text").agg(F.min("stock_code").alias("code"))
    equal = texts.join(first, "text").select(F.col("stock_code").alias("a"), F.col("code").alias("b"))

    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long = first.where(F.length("text") >= LEAST_LENGTH).repartition(tasks, "code", "text").withColumn("digits", F.regexp_replace("text", "[^0-9]", ""))
    text, n = F.col("text"), F.length("text")
    without = F.transform(F.sequence(F.lit(1), n), lambda i: _same(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))))
    shorter = store.replace(long.select("code", "digits", F.posexplode(without).alias("place", "rest")), "shorter_texts")
    replaced = shorter.groupBy("rest", "place", "digits").agg(F.min("code").alias("b"), F.collect_set("code").alias("codes"))  # texts that differ in one place
    replaced = replaced.where(F.size("codes") > 1).select(F.explode("codes").alias("a"), "b")
    inserted = shorter.join(long.select(_same(text).alias("rest"), "digits", F.col("code").alias("b")), ["rest", "digits"]).select(F.col("code").alias("a"), "b")
    return equal.union(replaced).union(inserted).where("a != b").distinct()


def best_sellers_by_article(lines: DataFrame, store: TableStore) -> DataFrame:
    """Units and revenue of every article, most units first. An article's code is the smallest of its stock codes."""
    per_text = fact_candidates(lines).groupBy("stock_code", "description").agg(F.sum("quantity").alias("units"), money_total("line_total").alias("revenue"))
    sales = store.replace(per_text, "sales_by_text")  # the lines are read, and their dates parsed, only once
    per_code = sales.groupBy("stock_code").agg(F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"))
    groups = smallest_reachable(alike_codes(sales, store), store, "alike_codes")
    named = per_code.join(groups, F.col("stock_code") == F.col("member"), "left").withColumn("article_code", F.coalesce("smallest", "stock_code"))
    articles = named.groupBy("article_code").agg(F.count("*").alias("stock_codes"), F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).cast("double").alias("revenue"))
    ranked = with_smaller(store.replace(articles.withColumn("_rank_by", -F.col("units")), "articles"), "_rank_by", "_better")
    return ranked.select((F.col("_better") + 1).cast("bigint").alias("units_rank"), "article_code", "stock_codes", "units", "revenue").orderBy("units_rank", "article_code")
