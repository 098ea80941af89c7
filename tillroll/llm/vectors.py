"""Near-duplicate vectors through an inverted multi-index.

Both halves of the unit vectors have a codebook of their own; the product of the codebooks is a grid
of cells, and each vector is stored in the cell of its nearest pair of centroids. A search visits the
cells in the order of their distance from the query, summed over the halves, until the wanted share
of neighbours is reached: as many cells as hold that share of simulated neighbours at the very
threshold. All vectors in a visited cell are then compared exactly, in double precision.

The codebooks are fitted to a sample of at most ``SAMPLE`` vectors; all vectors are stored and searched.
Equal vectors are searched once. Cells with many vectors are compared by pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.jaccard import whole_groups
from tillroll.llm.store import saved

SAMPLE, BLOCK, PER_CELL = 8192, 2048, 48


class Index(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        half = x.shape[1] // 2
        return [((b**2).sum(axis=1) - 2 * part @ b.T) for part, b in zip((x[:, :half], x[:, half:]), self.books, strict=True)]

    def cells(self, x: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of every vector, nearest first; the first is its own."""
        near, n = self.distances(x), min(visits or self.visits, len(self.books[0]) * len(self.books[1]))
        order = [np.argsort(d, axis=1, kind="stable") for d in near]
        # the n nearest cells are among those whose ranks a and b hold (a + 1) * (b + 1) <= n
        a, b = (np.array(v) for v in zip(*((a, b) for a in range(min(n, len(self.books[0]))) for b in range(min(n // (a + 1), len(self.books[1])))), strict=True))
        total = np.take_along_axis(near[0], order[0], 1)[:, a] + np.take_along_axis(near[1], order[1], 1)[:, b]
        first = np.argsort(total, axis=1, kind="stable")[:, :n]
        return np.take_along_axis(order[0], a[first], 1) * len(self.books[1]) + np.take_along_axis(order[1], b[first], 1)


def codebook(x: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centre = x[random.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = np.argmin((centre**2).sum(axis=1) - 2 * x @ centre.T, axis=1)
        n = np.bincount(own, minlength=len(centre))
        total = np.zeros_like(centre)
        np.add.at(total, own, x)
        centre = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centre)
    return centre


def fitted(x: np.ndarray, k: int, threshold: float, recall: float) -> Index:
    """x: a sample of unit vectors."""
    random, half = np.random.default_rng(7), x.shape[1] // 2
    index = Index((codebook(x[:, :half], k, random), codebook(x[:, half:], k, random)), 1)
    off = random.standard_normal(x.shape)
    off -= (off * x).sum(axis=1, keepdims=True) * x
    near = threshold * x + np.sqrt(1 - threshold**2) * off / np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
    most = min(256, k * k)
    found = index.cells(x, most) == index.cells(near, 1)
    rank = np.where(found.any(axis=1), found.argmax(axis=1), most)
    return index._replace(visits=int(np.quantile(rank, recall, method="higher")) + 1)


def unit(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long vectors, with length 1."""
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _visiting(vectors: DataFrame, index: Index, parts: dict[int, tuple[int, int]]) -> DataFrame:
    """Every vector as a member of its cell's blocks and as a query in the cells it visits. parts: blocks of members and of queries, where a cell has several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, len(b), 1024)):
            ids, seen = np.asarray(batch["id"]), index.cells(unit(batch["embedding"]))
            rows = []
            for k, (own, cells) in enumerate(zip(ids.tolist(), seen.tolist(), strict=True)):
                for spot, cell in enumerate(cells):
                    m, q = parts.get(cell, (1, 1))
                    if not spot:
                        rows += [((cell << 24) + (own % m << 12) + j, True, k) for j in range(q)]
                    rows += [((cell << 24) + (i << 12) + own % q, False, k) for i in range(m)]
            task, member, row = zip(*rows, strict=True)
            row = pa.array(row)
            for i in range(0, len(row), 8192):
                yield pa.RecordBatch.from_arrays([pa.array(task[i : i + 8192], pa.int64()), pa.array(member[i : i + 8192]), *(batch[c].take(row[i : i + 8192]) for c in ("id", "copies", "embedding"))], names=["task", "member", "id", "copies", "embedding"])

    return vectors.mapInArrow(run, "task long, member boolean, id long, copies long, " + f"embedding {dict(vectors.dtypes)['embedding']}")


def _compared(visits: DataFrame, threshold: float) -> DataFrame:
    """For every query its linked vectors, copies included, and an id that its links lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", None):
            task, member, ids, copies, x = *(np.asarray(table[c]) for c in ("task", "member", "id", "copies")), unit(table["embedding"].combine_chunks())
            cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1])).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(task)], strict=True):
                m, q = a + np.flatnonzero(member[a:b]), a + np.flatnonzero(~member[a:b])
                if not len(m) or not len(q):
                    continue
                link = x[q] @ x[m].T >= threshold
                link &= ids[q][:, None] != ids[m]
                i, j = np.nonzero(link)
                if not len(i):
                    continue
                to_m, to_q = ids[m].copy(), ids[q].copy()
                while True:  # the smallest id that links within these two blocks lead to
                    before = to_q.sum() + to_m.sum()
                    np.minimum.at(to_m, j, to_q[i])
                    np.minimum.at(to_q, i, to_m[j])
                    if to_q.sum() + to_m.sum() == before:
                        break
                n = link @ copies[m]
                hit, held = n > 0, link.any(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[q][hit], ids[m][held]])), pa.array(np.concatenate([n[hit], np.zeros(held.sum(), np.int64)])), pa.array(np.concatenate([to_q[hit], to_m[held]]))], names=["id", "n", "to"])

    return visits.repartition("task").sortWithinPartitions("task").mapInArrow(run, "id long, n long, to long")


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995) -> DataFrame:
    """vec_id, n_links (other vectors at the threshold or above), component_id (the smallest vec_id that links lead to) and kept (the component's first vector).

    Null and zero vectors, and those with null or non-finite components or another length than most,
    link with nothing.
    """
    x = F.col("embedding")
    sound = x.isNotNull() & (F.size(x) > 1) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, x).alias("embedding")).withColumn("key", F.when(F.col("embedding").isNotNull(), F.struct(F.xxhash64("embedding"), F.hash("embedding"), F.size("embedding"))))
    distinct = saved(keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    size = distinct.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    usable = distinct.where(F.size("embedding") == size["d"]).drop("key")
    share = min(1.0, 1.2 * SAMPLE / size["count"])
    sample = usable.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("embedding").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    if not len(sample):
        sample = usable.select("embedding").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    index = fitted(unit(sample), int(np.clip(np.sqrt(size["count"] / PER_CELL), 2, 256)), threshold, recall)
    visits = _visiting(usable, index, {})
    counts = visits.groupBy(F.shiftright("task", 24).alias("cell")).agg(F.sum(F.col("member").cast("int")).alias("m"), F.sum((~F.col("member")).cast("int")).alias("q")).where((F.col("m") > BLOCK) | (F.col("q") > 2 * BLOCK))
    parts = {r["cell"]: (min(4095, -(-r["m"] // BLOCK)), min(4095, -(-r["q"] // (2 * BLOCK)))) for r in counts.collect()}  # one row a cell at most
    found = saved(_compared(_visiting(usable, index, parts) if parts else visits, threshold))
    group = components(found.where("id != to").select(F.col("id").alias("a"), F.col("to").alias("b")).distinct())
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = saved(distinct.select("key", "id", "copies").join(links, "id", "left").join(group, "id", "left").select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(named, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
