"""Similarity join of documents on the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one node. Similar sets differ in few shingles, so in any common
order of all shingles they share one among the first few. Shingles that many documents share come
last in that order and so lead to few comparisons. Nodes that share a leading shingle and have
similar sizes form a size-banded tile. Each set has a bitmap in which every shingle flips one bit:
the bits in which two bitmaps differ count at most the shingles that the sets don't share, which
bounds their overlap from above. Tiles are first reduced to groups that the bound connects, most of
which are then equal; only the texts of these are brought together. Within a group, pairs that
aren't connected yet are decided by exact intersection of the sorted sets. A group returns the links
that connect it, so near copies yield about as many links as they have members.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.components import components
from tillroll.llm.store import saved

COMMON = 0.01  # a shingle in more than this share of the documents comes last; there are at most 100 times as many as a document has on average
TILE = 1 << 22  # shingles in a tile; larger groups are compared by pairs of blocks


class Sets:
    """The distinct shingles of each text in a chunk, as sorted numbers."""

    def __init__(self, column: pa.Array, size: int, common: np.ndarray):
        w = tx.words(column, lower=True)
        at, key = tx.windows(w, size)
        doc, n = w.doc[at] if len(at) else np.zeros(0, np.int64), np.diff(w.first)
        for k in range(1, size):  # shorter texts are one shingle
            if len(rows := np.flatnonzero(n == k)):
                total = np.zeros(len(rows), np.uint64)
                for i in range(k):
                    total = total * np.uint64(3) + w.hash[w.first[rows] + i]
                doc, key = np.concatenate([doc, rows]), np.concatenate([key, tx.mix(total + np.uint64(k))])
        key = key >> np.uint64(1)
        if len(common):
            key |= np.isin(key, common).astype(np.uint64) << np.uint64(63)
        order = np.argsort(key)
        order = order[np.argsort(doc[order], kind="stable")]
        doc, key = doc[order], key[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])) if len(doc) else np.zeros(0, bool)
        self.doc, self.key = doc[new], key[new]
        self.first = np.searchsorted(self.doc, np.arange(len(column) + 1))
        self.n = np.diff(self.first)

    def nodes(self) -> np.ndarray:
        """A hash of each set that doesn't depend on ``common``; its last byte is the set's size band."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(tx.mix(self.key & np.uint64(2**63 - 1)), dtype=np.uint64)])
        whole = tx.mix((sums[self.first[1:]] - sums[self.first[:-1]]) ^ self.n.astype(np.uint64))
        return (whole & np.uint64(2**64 - 256)) | bands(self.n).astype(np.uint64)

    def bitmaps(self) -> list[bytes]:
        """One bit and more for each shingle of a set, a power of two in all; every shingle flips one."""
        size = 1 << np.clip(np.ceil(np.log2(np.maximum(self.n, 1))), 8, 17).astype(np.int64)
        start = np.cumsum(size) - size
        spot = start[self.doc] + (self.key & (size[self.doc] - 1).astype(np.uint64)).astype(np.int64)
        raw = np.packbits(np.bincount(spot, minlength=int(size.sum())) & 1, bitorder="little").tobytes()
        return [raw[a : a + b] for a, b in zip((start // 8).tolist(), (size // 8).tolist(), strict=True)]


def bands(n: np.ndarray, similarity: float = 0.8) -> np.ndarray:
    """Sizes whose ratio is at least the similarity are in the same or in neighbouring bands."""
    return np.minimum(254, np.floor(np.log(np.maximum(n, 1)) / -np.log(similarity) + 1e-9)).astype(np.int64) + 1


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, node and bitmap of every row; the first row of a chunk also has the shingles that are common in it, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            s = Sets(chunk["text"], size, np.zeros(0, np.uint64))
            key, n = np.unique(s.key, return_counts=True)
            often = n >= max(3, COMMON * len(chunk))
            common = [[{"key": k, "n": c} for k, c in zip(key[often].astype(np.int64).tolist(), n[often].tolist(), strict=True)]] + [None] * (len(chunk) - 1)
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(s.n, pa.int64()), pa.array(s.nodes().view(np.int64), mask=s.n == 0), pa.array(s.bitmaps(), pa.binary()), pa.array(common, pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())])))], names=["doc_id", "n_shingles", "node", "bitmap", "common"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, node long, bitmap binary, common array<struct<key: long, n: long>>")


def leading_shingles(docs: DataFrame, size: int, similarity: float, common: np.ndarray) -> DataFrame:
    """key and node for the leading shingles of every set, once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for chunk in tx.chunks(batches):
            s = Sets(chunk["text"], size, common)
            node = s.nodes()
            fresh = np.zeros(len(node), bool)
            fresh[np.unique(node, return_index=True)[1]] = True
            fresh &= ~np.isin(node, done) & (s.n > 0)
            done = np.concatenate([done, node[fresh]])
            lead = np.where(fresh, s.n - np.ceil(similarity * s.n - 1e-9).astype(np.int64) + 1, 0)
            yield pa.RecordBatch.from_arrays([pa.array(s.key[tx.ragged(s.first[:-1], lead)].view(np.int64)), pa.array(np.repeat(node, lead).view(np.int64))], names=["key", "node"])

    return docs.select("text").mapInArrow(run, "key long, node long")


def _tiles(key: np.ndarray, node: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Tile and node for all nodes that share a key and may be similar in size; equal tiles come once."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
    key, node = key[new], node[new]
    _, back, n = np.unique(key, return_inverse=True, return_counts=True)
    key, node = key[n[back] > 1], node[n[back] > 1]
    band = node & np.uint64(255)
    tile = tx.mix(np.concatenate([key, key]) ^ (np.concatenate([band, band - np.uint64(1)]) << np.uint64(55)))
    node = np.concatenate([node, node])
    order = np.argsort(tile, kind="stable")
    tile, node = tile[order], node[order]
    first = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.zeros(0, np.int64)
    n = np.diff(np.append(first, len(tile)))
    members = tx.mix(np.add.reduceat(tx.mix(node), first)) if len(first) else np.zeros(0, np.uint64)
    _, once = np.unique(members, return_index=True)
    once = once[n[once] > 1]
    name, start, n = members[once], first[once], n[once]
    block = np.clip(TILE * similarity ** (node[start] & np.uint64(255)).astype(float), 32, 8192).astype(np.int64)
    small = n <= block
    out = [(np.repeat(name[small], n[small]), node[tx.ragged(start[small], n[small])])]
    for k in np.flatnonzero(~small):
        own, half = node[start[k] : start[k] + n[k]], max(1, int(block[k]) // 2)
        parts = [own[i : i + half] for i in range(0, len(own), half)]
        for i in range(len(parts)):
            for j in range(i + 1, len(parts)):
                both = np.concatenate([parts[i], parts[j]])
                out.append((np.full(len(both), tx.mix(name[k : k + 1] + np.uint64(i * len(parts) + j))[0]), both))
    return np.concatenate([t for t, _ in out]), np.concatenate([x for _, x in out])


def tiles(leading: DataFrame, similarity: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.asarray(b["key"]).view(np.uint64), np.asarray(b["node"]).view(np.uint64)) for b in batches if len(b)]
        if held:
            tile, node = _tiles(*map(np.concatenate, zip(*held, strict=True)), similarity)
            for i in range(0, len(tile), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(x[i : i + (1 << 16)].view(np.int64)) for x in (tile, node)], names=["tile", "node"])

    return leading.repartition("key").mapInArrow(run, "tile long, node long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, content: str | None = "text") -> Iterator[pa.Table]:
    """Tables of about a chunk, or without ``content`` of a batch, that don't part equal values of a sorted column."""
    held: list[pa.RecordBatch] = []
    for batch in tx.chunks(batches, content) if content else filter(len, batches):
        value = np.asarray(batch[column])
        cut = int(np.argmax(value == value[-1]))
        if cut:
            held.append(batch.slice(0, cut))
        if held and (cut or held[-1][column][-1].as_py() != value[0]):
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def connected(n: np.ndarray, bitmaps: list[bytes], similarity: float, decide: Callable[[int, int], bool]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Groups of sets with sizes n, and the links that connect them: pairs within the bitmaps' bound that aren't connected yet, if ``decide`` agrees."""
    order = np.argsort(n, kind="stable")
    width = min(map(len, bitmaps))
    maps = np.stack([np.bitwise_xor.reduce(np.frombuffer(bitmaps[i], np.uint64).reshape(-1, width // 8), axis=0) for i in order.tolist()])
    size, group, links = n[order], np.arange(len(n)), []
    most = np.searchsorted(size, size / similarity + 1e-9, "right")
    for i in range(len(n) - 1):
        near = np.flatnonzero(group[i + 1 : most[i]] != group[i]) + i + 1
        if len(near):
            apart = np.bitwise_count(maps[near] ^ maps[i]).sum(axis=1, dtype=np.int64)
            for j in near[apart * (1 + similarity) <= (1 - similarity) * (size[near] + size[i]) + 1e-9].tolist():
                if group[j] != group[i] and decide(int(order[i]), int(order[j])):
                    group[group == group[j]] = group[i]
                    links.append((int(order[i]), int(order[j])))
    out = np.empty(len(n), np.int64)
    out[order] = group
    return out, links


def reduced(tiled: DataFrame, similarity: float) -> DataFrame:
    """``tile`` and ``doc_id`` of the groups that the bitmaps connect; equal groups come once. tiled: tile, doc_id, n_shingles, bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for table in whole_groups(batches, "tile", "bitmap"):
            tile, doc, n, maps = np.asarray(table["tile"]), np.asarray(table["doc_id"]), np.asarray(table["n_shingles"]), table["bitmap"].to_pylist()
            cuts, out = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])).tolist(), []
            for a, b in zip(cuts, [*cuts[1:], len(tile)], strict=True):
                group, links = connected(n[a:b], maps[a:b], similarity, lambda i, j: True)
                for g in {int(group[i]) for i, _ in links}:
                    own = np.sort(doc[a:b][group == g])
                    name = int(tx.mix(np.sum(tx.mix(own.view(np.uint64)), keepdims=True)).view(np.int64)[0])
                    if name not in done:
                        done.add(name)
                        out.append((np.full(len(own), name), own))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["tile", "doc_id"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "tile long, doc_id long").distinct()


def verified(members: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links a, b among the documents of each tile; members: tile, doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tile, doc = np.asarray(table["tile"]), np.asarray(table["doc_id"])
            s = Sets(table["text"].combine_chunks(), size, np.zeros(0, np.uint64))
            maps, keys = s.bitmaps(), np.split(s.key, s.first[1:-1])

            def similar(i: int, j: int) -> bool:
                both = len(np.intersect1d(keys[i], keys[j], assume_unique=True))
                return both >= similarity * (len(keys[i]) + len(keys[j]) - both) - 1e-9

            cuts, out = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])).tolist(), []
            for a, b in zip(cuts, [*cuts[1:], len(tile)], strict=True):
                out += [(a + i, a + j) for i, j in connected(s.n[a:b], maps[a:b], similarity, lambda i, j, a=a: similar(a + i, a + j))[1]]
            x, y = np.array(out, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(doc[x]), pa.array(doc[y])], names=["a", "b"])

    return members.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    component_id is the smallest doc_id that links of at least the similarity lead to. Null texts
    and texts without words have no shingles and no links; they are components of their own.
    """
    sets = saved(shingle_sets(docs, size))
    rows = sets.count()
    often = sets.select(F.explode("common").alias("c")).groupBy("c.key").agg(F.sum("c.n").alias("n")).where(F.col("n") > COMMON * rows)
    common = np.array([r[0] for r in often.select("key").collect()], np.int64).view(np.uint64)  # bounded, see COMMON
    common = common & np.uint64(2**63 - 1)
    nodes = saved(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")))
    tiled = saved(tiles(leading_shingles(docs, size, similarity, common), similarity)).join(nodes, "node")
    tiled = saved(reduced(tiled.select("tile", "doc_id", "n_shingles", "bitmap"), similarity))
    texts = docs.select(F.col("doc_id").cast("long"), "text").hint("merge")  # not a broadcast: the tiles grow with the documents
    members = texts.join(tiled, "doc_id").select("tile", "doc_id", "text")
    found = components(saved(verified(members, size, similarity).distinct()))
    named = saved(nodes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("node", F.coalesce("component", "doc_id").alias("component_id")))
    return sets.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of one document of each group of similar ones, that with the smallest doc_id."""
    copies = similar_documents(docs, **options).where("component_id != doc_id").select("doc_id").distinct()
    return docs.hint("merge").join(saved(copies), "doc_id", "left_anti").select(docs.columns)
