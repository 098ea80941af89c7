"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of components rounded down to multiples of 1 / ``scale``, so scores are
whole numbers and ties are real. Distances serve the search: with one more component that makes all rows equally
long, the inner product with an anchor falls as the distance from it grows.

The index is a tree. Each node has several split points, and a row belongs below the nearest one, so that
hyperplanes part the siblings. For each pair of siblings, the node knows the range of distances from one's split
point to the rows below the other. A search looks for scores in a window, which is an annulus around the anchor.
A sibling whose range can't meet the annulus from some split point is left out with all its rows; every row of
the leaves that remain is compared exactly.

The split points come from a sample of at most ``SAMPLE`` rows; ranges and leaves cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.jaccard import whole_groups
from tillroll.llm.sampling import bounded
from tillroll.llm.store import saved

SAMPLE, FAN, LEAF, THIN = 16_384, 8, 2048, 16  # split points a node, rows a leaf at best, sampled rows a leaf at least
ROWS, QUERIES = 2048, 1024  # compared at once
FOUND = "anchor_id long, query int, other_id long, score long"


class Node(NamedTuple):
    points: np.ndarray
    below: list[int]  # for each split point a node, or ~leaf
    low: np.ndarray  # least distance from split point i to the rows below j
    high: np.ndarray


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in points], axis=1)


def planted(x: np.ndarray, total: int) -> tuple[list[Node], int]:
    """Nodes without rows, and the number of leaves; x: a sample of so many rows in all."""
    random, nodes, leaves = np.random.default_rng(3), [], 0

    def grow(own: np.ndarray) -> int:
        nonlocal leaves
        points = [x[random.choice(own)]] if len(own) else []
        if len(own) >= FAN * THIN and len(own) * total > LEAF * len(x):
            least = distances(x[own], points)[:, 0]
            while len(points) < FAN and least.max() > 0:  # the row that is farthest from all others so far
                points.append(x[own[np.argmax(least)]])
                least = np.minimum(least, distances(x[own], points[-1:])[:, 0])
        if len(points) < 2:
            leaves += 1
            return ~(leaves - 1)
        k, near = len(nodes), np.argmin(distances(x[own], points), axis=1)
        size = (len(points), len(points))
        nodes.append(Node(np.array(points), [], np.full(size, np.inf), np.full(size, -np.inf)))
        nodes[k].below.extend([grow(own[near == j]) for j in range(len(points))])
        return k

    grow(np.arange(len(x)))
    return nodes, leaves


def settled(nodes: list[Node], x: np.ndarray) -> np.ndarray:
    """The leaf of every row. The nodes' ranges widen to hold the rows."""
    leaf, open_ = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))] if nodes else []
    while open_:
        k, own = open_.pop()
        away = distances(x[own], nodes[k].points)
        near = np.argmin(away, axis=1)
        for j, below in enumerate(nodes[k].below):
            if not len(rows := np.flatnonzero(near == j)):
                continue
            np.minimum(nodes[k].low[:, j], away[rows].min(axis=0), out=nodes[k].low[:, j])
            np.maximum(nodes[k].high[:, j], away[rows].max(axis=0), out=nodes[k].high[:, j])
            if below < 0:
                leaf[own[rows]] = ~below
            else:
                open_.append((below, own[rows]))
    return leaf


def reached(nodes: list[Node], x: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query's row and a leaf that may hold rows at a distance from inner to outer."""
    if not nodes:
        return np.arange(len(x)), np.zeros(len(x), np.int64)
    found, open_ = [], [(0, np.arange(len(x)))]
    while open_:
        k, own = open_.pop()
        away = distances(x[own], nodes[k].points)
        for j, below in enumerate(nodes[k].below):
            low, high = nodes[k].low[:, j], nodes[k].high[:, j]
            least, most = np.maximum(away - high, low - away).max(axis=1), (away + high).min(axis=1)
            rows = own[(least <= outer[own]) & (most >= inner[own])]
            if len(rows) and high[j] >= 0:
                if below < 0:
                    found.append((rows, np.full(len(rows), ~below)))
                else:
                    open_.append((below, rows))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


class Index(NamedTuple):
    nodes: list[Node]
    longest: float  # squared length that all rows have with their last component
    rows: DataFrame  # leaf, vec_id, label and x


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten(), np.float64).reshape(len(column), -1)


def even(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows with a last component that makes them equally long."""
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))])


def indexed(rows: DataFrame) -> Index | None:
    """rows: vec_id, label and x, equally long. None without rows."""
    square = F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)
    total, longest = rows.agg(F.count("*"), F.max(square)).first()
    if not total:
        return None
    nodes, _ = planted(even(matrix(bounded(rows, SAMPLE, "vec_id").select("x").toArrow()["x"]), longest), total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["leaf", "vec_id", "label", "x", "spot", "low", "high"]
        own = [n._replace(low=n.low.copy(), high=n.high.copy()) for n in nodes]
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, len(b), 4096)):
            leaf = settled(own, even(matrix(batch["x"]), longest))
            gap = [pa.nulls(len(batch), t) for t in (pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(leaf), batch["vec_id"], batch["label"], batch["x"], *gap], names=names)
        low, high = (np.concatenate([r.ravel() for r in part]) if own else np.zeros(0) for part in ([n.low for n in own], [n.high for n in own]))
        spot = np.flatnonzero(high >= 0)
        gap = [pa.nulls(len(spot), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([*gap, pa.array(spot), pa.array(low[spot]), pa.array(high[spot])], names=names)

    placed = saved(rows.select("vec_id", "label", "x").mapInArrow(run, "leaf long, vec_id long, label long, x array<double>, spot long, low double, high double"))
    ranges = placed.where("spot is not null").groupBy("spot").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas()  # at most FAN for each split point
    at = 0
    for node in nodes:
        size = node.low.size
        own = ranges[(ranges.spot >= at) & (ranges.spot < at + size)]
        node.low.ravel()[own.spot - at], node.high.ravel()[own.spot - at] = own.low, own.high
        at += size
    return Index(nodes, longest, placed.where("leaf is not null").select("leaf", "vec_id", "label", "x"))


def compared(index: Index, queries: DataFrame, same: bool, k: int, near: bool) -> DataFrame:
    """For every query the k best rows of each block that it visits; near: only in the leaf where it belongs itself. queries: anchor_id, query, label, x, least and most (scores)."""
    nodes, longest = index.nodes, index.longest

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 512) for b in batches for i in range(0, len(b), 512)):
            x = matrix(batch["x"])
            if near:
                row, leaf = np.arange(len(x)), settled([n._replace(low=n.low.copy(), high=n.high.copy()) for n in nodes], even(x, longest))
            else:
                both = (x**2).sum(axis=1) + longest
                inner, outer = (np.sqrt(np.maximum(both - 2 * np.asarray(batch[c], np.float64), 0)) for c in ("most", "least"))
                row, leaf = reached(nodes, np.column_stack([x, np.zeros(len(x))]), inner * (1 - 1e-9) - 1e-6, outer * (1 + 1e-9) + 1e-6)
            for part in (slice(i, i + 4096) for i in range(0, len(row), 4096)):
                yield pa.RecordBatch.from_arrays([pa.array(leaf[part]), *(c.take(pa.array(row[part])) for c in batch.columns)], names=["leaf", *batch.schema.names])

    visits = saved(queries.mapInArrow(visit, "leaf long, " + ", ".join(f"{c} {t}" for c, t in queries.dtypes)))
    blocks = index.rows.groupBy("leaf").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("rows")).join(visits.groupBy("leaf").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("queries")), "leaf")
    blocks = F.broadcast(saved(blocks))  # a row for each leaf, of which a bounded sample has few

    def dealt(df: DataFrame, key: Column, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block on the other side."""
        copy = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int")).withColumn(other, copy)

    rows = dealt(index.rows, F.col("vec_id"), "rows", "queries")
    asked = dealt(visits, F.struct("anchor_id", "query"), "queries", "rows")
    both = asked.unionByName(rows, allowMissingColumns=True).withColumn("task", F.struct("leaf", "rows", "queries")).withColumn("task", F.xxhash64("task"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", None):
            task = np.asarray(table["task"])
            cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1])).tolist()
            for part in (table.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], len(task)], strict=True)):
                row = np.asarray(part["vec_id"].is_valid())
                q, m = part.filter(pa.array(~row)), part.filter(pa.array(row)).sort_by("vec_id")
                if not len(q) or not len(m):
                    continue
                anchor, ids, least, most, label, other = (np.asarray(t[c]) for t, c in ((q, "anchor_id"), (m, "vec_id"), (q, "least"), (q, "most"), (q, "label"), (m, "label")))
                score = matrix(q["x"]) @ matrix(m["x"]).T
                fits = (score >= least[:, None]) & (score <= most[:, None]) & (anchor[:, None] != ids) & ((label[:, None] == other) == same)
                score[~fits] = -np.inf
                for _ in range(min(k, len(ids))):
                    best = np.argmax(score, axis=1)  # of equal scores the smallest id's
                    top = score[np.arange(len(best)), best]
                    hit = np.flatnonzero(top > -np.inf)
                    score[np.arange(len(best)), best] = -np.inf
                    yield pa.RecordBatch.from_arrays([q["anchor_id"].combine_chunks().take(pa.array(hit)), q["query"].combine_chunks().take(pa.array(hit)), pa.array(ids[best[hit]]), pa.array(top[hit].astype(np.int64))], names=["anchor_id", "query", "other_id", "score"])

    return both.repartition("task").sortWithinPartitions("task").mapInArrow(run, FOUND)


def nearest(index: Index, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best rows with scores from least to most for every query, with their rank. What a query's own leaf holds narrows its window before it visits the others."""
    first = compared(index, queries, same, k, near=True).groupBy("anchor_id", "query").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("score"), False).alias("scores"))
    narrowed = queries.join(first.where(F.col("n") >= k), ["anchor_id", "query"], "left").select(*(c for c in queries.columns if c != "least"), F.greatest("least", F.try_element_at("scores", F.lit(k))).alias("least"))
    order = Window.partitionBy("anchor_id", "query").orderBy(F.desc("score"), "other_id")
    return compared(index, narrowed, same, k, near=False).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column | None = None, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score: for each anchor and each of its best rows of the same label, the best rows of other labels that score from ``low`` to ``high`` percent of it.

    vectors: vec_id, label, embedding. anchors: which rows; by default those whose vec_id is divisible by 50.
    Equal scores go by vec_id. Rows with a null label, a null vector, a null or non-finite component or
    another number of components than most take no part. Rows that repeat a vec_id must agree and count once.
    """
    x = F.col("embedding")
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("x"))
    rows = saved(rows.dropDuplicates(["vec_id"]))
    size = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    index = indexed(rows.where(F.size("x") == size["d"])) if size else None
    if index is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = index.rows.where(anchors if anchors is not None else F.col("vec_id") % 50 == 0).select(F.col("vec_id").alias("anchor_id"), "label", "x")
    all_scores = [F.lit(v).cast("long").alias(c) for c, v in (("least", -(1 << 60)), ("most", 1 << 60))]
    liked = saved(nearest(index, asked.select("anchor_id", F.lit(0).alias("query"), "label", "x", *all_scores), True, positives).select("anchor_id", F.col("rank").alias("query"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    p = F.col("positive_score")
    window = liked.withColumn("least", F.ceil(p * low / 100).cast("long")).withColumn("most", F.floor(p * high / 100).cast("long")).where("least <= most")
    found = nearest(index, saved(window.join(asked, "anchor_id").select("anchor_id", "query", "label", "x", "least", "most")), False, negatives)
    return found.join(liked, ["anchor_id", "query"]).select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
