"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import TableStore


def smallest_reachable(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``member`` and ``smallest``, the smallest member that links (columns a and b) lead to, for everything linked.

    Each round, a member takes the smallest value that its neighbours know, and then what that one knows,
    which about doubles the distance covered. Rounds are written to tables ``name``, so that none is computed twice.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges = store.replace(both, f"{name}_links")
    known = store.replace(edges.groupBy(F.col("a").alias("member")).agg(F.least(F.first("a"), F.min("b")).alias("smallest")), name)
    while True:
        told = edges.join(known, F.col("b") == F.col("member")).groupBy("a").agg(F.min("smallest").alias("told"))
        nearer = known.join(told, F.col("member") == F.col("a")).select("member", F.least("smallest", "told").alias("smallest"))
        beyond = known.select(F.col("member").alias("via"), F.col("smallest").alias("beyond"))
        after = nearer.join(beyond, F.col("smallest") == F.col("via"), "left").select("member", F.least("smallest", "beyond").alias("smallest"))
        before, known = known, store.replace(after, name)
        if known.exceptAll(before).isEmpty():
            return known
