"""Temperature mixing of sources to target weights.

A source's share of all tokens, raised to an exponent between 0 and 1 and normalised, is its weight:
1 keeps the natural mix, 0 weighs all sources alike. The exponent is found by repeated division of
its interval, each step one aggregation over the sources, so that the weights reach a target entropy
or no source repeats more often than allowed.

The weights are realised as block permutations: each source is dealt into blocks, every pass over a
source visits its blocks in another order, and the last pass stops at the block where the source's
budget of tokens is used up. ``position`` (0 to 1) orders the draws so that each part of the stream
has the wanted mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.store import saved

POINTS, STEPS = 15, 5  # exponents tried at once; 16 ** 5 parts of the interval


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _block(doc_id: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")


def exponent(sources: DataFrame, total: int, budget: int | None, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent that meets the entropy (nats), or the flattest one that keeps to the repetition limit; sources: one row each, with its tokens, at least one."""
    share, low, high = F.col("tokens") / F.lit(float(total)), 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * (k + 1) / (POINTS + 1) for k in range(POINTS)]
        row = sources.agg(*[
            f(x).alias(f"{name}{k}") for k, x in enumerate(tried)
            for name, f in (("z", lambda x: F.sum(F.pow(share, F.lit(x)))), ("e", lambda x: F.sum(F.pow(share, F.lit(x)) * F.log(share))), ("top", lambda x: F.max(F.pow(share, F.lit(x - 1)))), ("least", lambda x: F.min(F.pow(share, F.lit(x - 1)))))
        ]).first()  # a fixed number of sums

        def natural_enough(k: int, x: float) -> bool:
            if entropy is not None:
                return math.log(row[f"z{k}"]) - x * row[f"e{k}"] / row[f"z{k}"] <= entropy
            most = row[f"top{k}"] * budget / (row[f"z{k}"] * total) if budget else row[f"top{k}"] / row[f"least{k}"]
            return most <= max_repeats

        right = next((x for k, x in enumerate(tried) if natural_enough(k, x)), high)
        low, high = max([low, *(x for x in tried if x < right)]), right
    return high


def mixed(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, budget: int | None = None, blocks: int = 64) -> DataFrame:
    """The drawn rows, one for each pass that includes them, with ``epoch`` (from 0), ``position``, ``weight`` (the source's target share) and ``repeats``.

    budget: tokens to draw; by default as many as let every document appear once at least. Tokens
    are words. Sources without tokens, and so without a share, appear once. A null source counts as
    one named by the empty text. Shares within a source are exact to half a block.
    """
    source, block = F.coalesce(F.col("source").cast("string"), F.lit("")), _block(F.col("doc_id"), blocks)
    parts = saved(docs.groupBy(source.alias("_source"), block.alias("_block")).agg(F.sum(n_words(F.col("text"))).alias("tokens")))
    sources = saved(parts.groupBy("_source").agg(F.sum("tokens").alias("tokens")))
    used = sources.where("tokens > 0")
    total = used.agg(F.sum("tokens")).first()[0] or 0
    x = exponent(used, total, budget, max_repeats, entropy) if total else 1.0
    share = F.col("tokens") / F.lit(float(total or 1))
    z, least = used.agg(F.sum(F.pow(share, F.lit(x))), F.min(F.pow(share, F.lit(x - 1)))).first()
    repeats = F.pow(share, F.lit(x - 1)) * F.lit((budget / (z * total) if budget else 1 / least) if total else 1.0)
    plan = sources.select("_source", F.col("tokens").alias("_all"), F.when(F.col("tokens") > 0, F.pow(share, F.lit(x)) / F.lit(z or 1.0)).otherwise(0.0).alias("weight"), F.when(F.col("tokens") > 0, F.round(repeats, 6)).otherwise(1.0).alias("repeats"))
    order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64("_source", "_block", "epoch"), "_block")
    visits = (
        parts.join(plan, "_source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
        .withColumn("_before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens") / 2)
        .withColumn("_rank", F.row_number().over(order) - 1)
        .where((F.col("epoch") + 1 <= F.col("repeats")) | (F.col("_before") <= (F.col("repeats") - F.col("epoch")) * F.col("_all")))
        .groupBy("_source", "_block").agg(F.first("weight").alias("weight"), F.first("repeats").alias("repeats"), F.collect_list(F.struct("epoch", "_rank")).alias("_visits"))
    )
    own = [c for c in docs.columns if c not in ("epoch", "position", "weight", "repeats")]
    spot = F.pmod(F.xxhash64("doc_id", "_visit.epoch"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    position = F.least(F.lit(1.0), (F.col("_visit.epoch") + (F.col("_visit._rank") + spot) / blocks) / F.col("repeats"))
    return (
        docs.select(*own, source.alias("_source"), block.alias("_block")).join(visits, ["_source", "_block"])
        .withColumn("_visit", F.explode("_visits"))
        .select(*own, F.col("_visit.epoch").alias("epoch"), position.alias("position"), "weight", "repeats")
    )
