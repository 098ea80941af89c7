"""Removal of passages that occur more than once in a corpus.

Every byte goes that a string of ``length`` bytes covers which also starts anywhere else. Each such
string holds an anchor, the short run of bytes with the smallest hash in it, so equal strings meet at
equal anchors. So that few different texts meet, an anchor includes the bytes on one side of that run, up
to half of the rest: any string reaches so far on one side at least. The strings with the same anchor
make up one segment of a text. Segments that agree as a
whole are repeated throughout. Where different segments meet at an anchor, one of each kind goes to a
shard, whose suffix array shows the strings that begin alike for the whole length.

Where a passage stands in many texts, the segments at its edges differ from text to text and share an
anchor. An anchor with more than ``SHARD`` segments is crowded: its segments are dealt out over all
tasks, and their strings are counted by hash, so that no suffix array grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.jaccard import whole_groups
from tillroll.llm.store import saved
from tillroll.llm.suffixes import repeated

SHARD = 4096  # segments of a suffix array at most, each of less than twice the length
SEGMENT = ["anchor", "segment", "doc_id", "start", "n", "seen"]
SPOTS = "array<struct<doc_id: long, start: long>>"


def segments(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per segment: hashes of anchor and segment, and the starts (first and number) of its strings.

    A task sums up equal segments: ``seen`` is 2 for the first of several, 1 for a single one. The
    others, 0, are known to be repeated; they have an anchor of their own, so that a passage that a
    large share of all texts holds doesn't bring all of them into one task.
    """
    half = (length - gram) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = np.zeros(0, np.uint64)
        for chunk in tx.chunks(batches):
            data, offsets = tx.utf8(chunk["text"])
            if len(data) < length:
                continue
            spans, at = tx.SpanHashes(data), np.arange(len(data) - gram + 1)
            low, span, width = (spans.of(at, at + gram) << np.uint64(30) >> np.uint64(2)) & ~np.uint64((1 << 30) - 1) | at.astype(np.uint64), length - gram + 1, 1
            while 2 * width <= span:
                low, width = np.minimum(low[:-width], low[width:]), 2 * width
            low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
            anchor = (low & np.uint64((1 << 30) - 1)).astype(np.int64)
            doc = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
            start = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[doc + 1])
            if not len(start):
                continue
            anchor = anchor[start]
            right = start >= anchor - (length - gram - half)
            first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (right[1:] != right[:-1])))
            n, anchor, start, right = np.diff(np.append(first, len(start))), anchor[first], start[first], right[first]
            key = tx.mix(spans.of(np.where(right, anchor, anchor - half), anchor + gram + np.where(right, half, 0)) + right.astype(np.uint64))
            whole = tx.mix(spans.of(start, start + n - 1 + length) + (anchor - start).astype(np.uint64))
            kinds, leader, back, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            old = np.isin(kinds, repeats)
            known = old[back] | (leader[back] != np.arange(len(whole)))
            repeats = np.concatenate([repeats, kinds[(count > 1) & ~old]])
            ids, place = np.asarray(chunk["doc_id"])[doc[start]], start - offsets[doc[start]]
            key = np.where(known, tx.mix(whole + tx.mix(ids.astype(np.uint64)) + place.astype(np.uint64)), key)
            own = [key.view(np.int64), whole.view(np.int64), ids, place, n, np.where(known, 0, np.minimum(count[back], 2))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in own], names=SEGMENT)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{c} long" for c in SEGMENT))


def meetings(found: DataFrame) -> DataFrame:
    """The segments that meet others at their anchor: ``whole`` if an equal one is among them, and ``shard`` for one of each kind where kinds differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.stack([np.asarray(b[c]) for c in SEGMENT]) for b in batches if len(b)]
        if not held:
            return
        rows = np.concatenate(held, axis=1)
        known = rows[5] == 0
        yield pa.RecordBatch.from_arrays([*(pa.array(rows[c, known]) for c in (2, 3, 4)), pa.array(np.ones(known.sum(), bool)), pa.nulls(int(known.sum()), pa.int64())], names=["doc_id", "start", "n", "whole", "shard"])
        rows = rows[:, ~known]
        if not rows.size:
            return
        rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
        kind = np.append(True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
        meet = np.append(True, rows[0, 1:] != rows[0, :-1])
        of_kind, of_meet = np.cumsum(kind) - 1, np.cumsum(meet) - 1
        whole = np.bincount(of_kind, rows[5])[of_kind] > 1
        mixed = np.bincount(of_meet, kind)[of_meet] > 1
        keep = np.flatnonzero(whole | mixed)
        for i in range(0, len(keep), 1 << 16):
            k = keep[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([*(pa.array(rows[c, k]) for c in (2, 3, 4)), pa.array(whole[k]), pa.array(rows[0, k], mask=~(mixed & kind)[k])], names=["doc_id", "start", "n", "whole", "shard"])

    return found.repartition("anchor").mapInArrow(run, "doc_id long, start long, n long, whole boolean, shard long")


def dealt(found: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The meetings at all anchors but the crowded ones, and the segments to compare: those of the shards, and with ``crowd``, their anchor, those of crowded anchors, each with a shard of its own."""
    crowded = F.broadcast(saved(found.groupBy("anchor").count().where(F.col("count") > most).select("anchor")))  # at most 1 / most of the segments
    met = saved(meetings(found.join(crowded, "anchor", "left_anti")))
    shards = met.where("shard is not null").select("doc_id", "shard", "start", "n", F.lit(None).cast("long").alias("crowd"), F.lit(1).cast("long").alias("seen"))
    apart = found.join(crowded, "anchor", "left_semi").select("doc_id", F.xxhash64("doc_id", "start").alias("shard"), "start", "n", F.col("anchor").alias("crowd"), F.when(F.col("seen") == 0, 2).otherwise(F.col("seen")).alias("seen"))
    return met, shards.unionByName(apart)


def cut_out(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each segment to compare; texts: doc_id, text and parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            rows = [(p["shard"], doc, p["start"], p["n"], p["crowd"], p["seen"], raw[p["start"] : p["start"] + p["n"] - 1 + length]) for doc, text, parts in zip(*(chunk[c].to_pylist() for c in ("doc_id", "text", "parts")), strict=True) for raw in (text.encode(),) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if k == 6 else pa.int64()) for k, x in enumerate(zip(*rows, strict=True))], names=["shard", "doc_id", "start", "n", "crowd", "seen", "bytes"])

    return texts.mapInArrow(run, "shard long, doc_id long, start long, n long, crowd long, seen long, bytes binary")


def strings(table: pa.Table, length: int) -> pa.RecordBatch:
    """The distinct strings of segments at crowded anchors: anchor, hash, how often each was seen, and where."""
    raw, doc, start, n, crowd, seen = table["bytes"].to_pylist(), *(np.asarray(table[c]) for c in ("doc_id", "start", "n", "crowd", "seen"))
    at = np.cumsum([0, *map(len, raw)])[:-1]
    row, place = np.repeat(np.arange(len(n)), n), tx.ragged(at, n)
    key = tx.SpanHashes(np.frombuffer(b"".join(raw), np.uint8)).of(place, place + length).view(np.int64)
    order = np.lexsort((key, crowd[row]))
    key, row, place = key[order], row[order], place[order]
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (crowd[row[1:]] != crowd[row[:-1]])))
    spots = pa.StructArray.from_arrays([pa.array(doc[row]), pa.array(start[row] + place - at[row])], ["doc_id", "start"])
    return pa.RecordBatch.from_arrays([pa.array(crowd[row[first]]), pa.array(key[first]), pa.array(np.add.reduceat(seen[row], first)), pa.ListArray.from_arrays(pa.array(np.append(first, len(key)), pa.int32()), spots)], names=["crowd", "string", "seen", "spots"])


def found_in_shards(parts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated starts, by suffix array in shards and by number of equal strings at crowded anchors."""
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n": pa.int64(), "crowd": pa.int64(), "string": pa.int64(), "seen": pa.int64(), "spots": pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64())]))}

    def row_batch(own: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(own.values())))
        return pa.RecordBatch.from_arrays([own[c] if c in own else pa.nulls(size, t) for c, t in kinds.items()], names=list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", "bytes"):
            if len(apart := table.filter(pc.is_valid(table["crowd"]))):
                own = strings(apart, length)
                yield row_batch(dict(zip(own.schema.names, own.columns, strict=True)))
            table = table.filter(pc.is_null(table["crowd"]))
            if not len(table):
                continue
            raw, doc, start, n = table["bytes"].to_pylist(), *(np.asarray(table[c]) for c in ("doc_id", "start", "n"))
            at = np.cumsum([0, *map(len, raw)])
            text = np.frombuffer(b"".join(raw), np.uint8)
            flags = np.zeros(len(text), bool)
            flags[tx.ragged(at[:-1], n)] = True
            hit = np.flatnonzero(repeated(text, flags, length))
            if len(hit):
                row = np.searchsorted(at, hit, "right") - 1
                first = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(row) != 0)))
                row = row[first]
                yield row_batch({"doc_id": pa.array(doc[row]), "start": pa.array(start[row] + hit[first] - at[row]), "n": pa.array(np.diff(np.append(first, len(hit))))})

    found = saved(parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, f"doc_id long, start long, n long, crowd long, string long, seen long, spots {SPOTS}"))
    apart = found.where("crowd is not null").select("crowd", "string", "seen", "spots")
    often = apart.groupBy("crowd", "string").agg(F.sum("seen").alias("n")).where("n > 1").select("crowd", "string")
    equal = apart.join(often, ["crowd", "string"]).select(F.explode("spots").alias("spot")).select("spot.doc_id", "spot.start", F.lit(1).cast("long").alias("n"))
    return found.where("crowd is null").select("doc_id", "start", "n").unionByName(equal)


def without_runs(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes' spans; texts: doc_id, text and runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            rows = []
            for doc, text, runs in zip(*(chunk[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                raw, kept, done, spans, end = (text or "").encode(), [], 0, 0, -1
                for r in sorted(runs or [], key=lambda r: r["start"]):
                    a, b = r["start"], r["start"] + r["n"] - 1 + length
                    if a > end:
                        kept.append((done, a))
                        spans += 1
                    done = end = max(end, b)
                kept = [(a, b) for a, b in [*kept, (done, len(raw))] if a < b]
                rest = b"".join(raw[a:b] for a, b in kept)
                rows.append((doc, len(raw), len(raw) - len(rest), spans, hashlib.sha256(rest).hexdigest(), [{"start": a, "end": b} for a, b in kept]))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept array<struct<start: long, end: long>>")


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 32, most: int = SHARD) -> DataFrame:
    """What stays of every row's text, as UTF-8 bytes, without strings of ``length`` bytes that start more than once in the corpus. A null text counts as empty; rows that repeat a doc_id must repeat its text. An anchor with over ``most`` segments counts as crowded."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    met, parts = dealt(saved(segments(docs, length, gram)), most)
    parts = parts.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "start", "n", "crowd", "seen")).alias("parts"))
    parts = cut_out(texts.hint("merge").join(parts, "doc_id"), length)
    runs = met.where("whole").select("doc_id", "start", "n").unionByName(found_in_shards(parts, length))
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return without_runs(texts.hint("merge").join(runs, "doc_id", "left"), length)
