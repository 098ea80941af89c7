"""Best-fit packing of tokenized documents into training sequences.

Every document becomes subword ids with an end id after them. Documents longer than a sequence are
cut into full pieces and a rest; no other document is cut. A sequence has three capacities: tokens,
documents, and attention cost (the sum of squared lengths, what attention within documents costs).
Pieces are placed longest first. Among the sequences that can take a piece under every capacity, the
one with the smallest weighted norm of what would stay free gets it, or, with ``rule="dot"``, the
one whose free capacity has the largest weighted dot product with the piece's demand.

Pieces are dealt to groups of about ``GROUP`` pieces, each packed by one task. Sequences that a
group leaves partly empty are opened again and packed together in a second round, so the number of
groups costs next to nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.store import saved

GROUP = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _encoder(file: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words many at a time: a special token between them takes less than a call for each. Gives the ids of all words, and how many each has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(file)
    mark_id, mark = next((k, t.content) for k, t in model.get_added_tokens_decoder().items())

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = [i for i, w in enumerate(words) if mark in w]  # encoded by themselves, and left empty among the others
        own = [model.encode(words[i], add_special_tokens=False).ids for i in marked]
        if marked:
            words = words.copy()
            for i in marked:
                words[i] = ""
        texts = [mark.join([*words[k : k + 256], ""]) for k in range(0, len(words), 256)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in model.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark_id)
        sizes, ids = np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)
        if marked:
            n = np.array([len(x) for x in own])
            ids = np.insert(ids, np.repeat((np.cumsum(sizes) - sizes)[marked], n), np.concatenate(own))
            sizes[marked] = n
        return ids, sizes

    return encode


@lru_cache(maxsize=1)
def _subwords(file: str) -> tx.Subwords:
    """Kept for all tasks that a process runs, so that each doesn't encode the same words again."""
    return tx.Subwords(_encoder(file), 1_000_000)


def tokenized_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str = "word_bpe_49k.json", end_id: int = 1, folder: str | None = None) -> DataFrame:
    """One row per piece of a document: its place in the document, length and checksum of the ids (little-endian, 32 bits).

    A null text is an empty one: the end id alone. The tokenizer must ignore case, part words at white
    space, and part points and commas from ASCII letters and digits next to them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(tx.tokenizer_file(tokenizer, folder))
        for chunk in tx.chunks(batches):
            special = b"<|" in tx.utf8(chunk["text"])[0].tobytes()  # these are told apart by case
            w = tx.words(chunk["text"], lower=not special, stops=True)
            ids, sizes = subwords.of(w)
            at = np.concatenate([[0], np.cumsum(sizes)])[w.first]
            ids = ids.astype("<u4")
            rows = []
            for doc, a, b in zip(chunk["doc_id"].to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id))
                rows += [(doc, k, s, min(capacity, len(own) - s), zlib.crc32(own[s : s + capacity])) for k, s in enumerate(range(0, len(own), capacity))]
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(length: np.ndarray, capacity: np.ndarray, weight: np.ndarray, rule: str) -> np.ndarray:
    """The sequence of each piece, longest first."""
    out, share = np.zeros(len(length), np.int64), weight / capacity**2
    free, name, opened, used = np.zeros((3, 256)), np.zeros(256, np.int64), 0, 0
    for i in np.argsort(-length, kind="stable").tolist():
        demand = np.array([length[i], 1.0, float(length[i]) ** 2])
        left = free[:, :used] - demand[:, None]
        fits = np.flatnonzero((left[0] >= 0) & (left[1] >= 0) & (left[2] >= 0))
        if len(fits):
            score = share @ left[:, fits] ** 2 if rule == "norm" else -(share * demand) @ free[:, fits]
            k = fits[np.argmin(score)]
        else:
            if used == len(name):
                free, name = np.concatenate([free, np.zeros_like(free)], axis=1), np.concatenate([name, np.zeros_like(name)])
            k, used, opened = used, used + 1, opened + 1
            free[:, k], name[k] = capacity, opened - 1
        free[:, k] -= demand
        out[i] = name[k]
        if (free[:, k] < 1).any():  # full: the last open one takes its place
            used -= 1
            free[:, k], name[k] = free[:, used], name[used]
    return out


def pack(pieces: DataFrame, capacity: int = 4096, max_docs: int | None = None, max_cost: float | None = None, weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6), rule: str = "norm") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with doc_id, piece and length (1 to capacity).

    Without ``max_docs`` and ``max_cost``, their capacities are those of a sequence of one-token
    documents and of one document of full length, which any set of pieces that fits respects.
    """
    limits = np.array([capacity, max_docs or capacity, max_cost or float(capacity) ** 2], float)
    if limits[2] < float(capacity) ** 2:
        raise ValueError("max_cost must allow one piece of full length")
    weight, names = np.array(weights), pieces.columns

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        rows["sequence_id"] = best_fit(rows["length"].to_numpy(), limits, weight, rule) + (key[0] << 24)
        rows = rows.sort_values("sequence_id", kind="stable", ignore_index=True)
        total = rows.groupby("sequence_id")["length"]
        rows["offset"] = total.cumsum() - rows["length"]
        rows["filled"] = total.transform("sum")
        return rows.drop(columns="group")

    def packed(df: DataFrame, first: int, salt: int) -> DataFrame:
        groups = max(1, round(df.count() / GROUP))
        group: Column = F.pmod(F.xxhash64("doc_id", "piece", F.lit(salt)), F.lit(groups)) + F.lit(first)
        schema = ", ".join(f"`{k}` {t}" for k, t in pieces.dtypes) + ", sequence_id long, offset long, filled long"
        return saved(df.select(*names, group.alias("group")).groupBy("group").applyInPandas(run, schema))

    once = packed(pieces, 0, 0)
    loose = F.col("filled") < F.lit(int(0.995 * capacity))
    again = packed(once.where(loose).select(*names), 1 << 30, 1)
    return once.where(~loose).unionByName(again).drop("filled")


def pack_documents(docs: DataFrame, capacity: int = 4096, **options) -> DataFrame:
    """Tokenizes and packs whole documents; one row per piece."""
    return pack(saved(tokenized_pieces(docs, capacity)), capacity, **options)
