"""Aligning the tokens of two tokenizers over the same texts.

Token ends are byte offsets. Where tokens of both sides end together, a text can be cut. An interval
of tokens is divided at a common end near its middle, which a bisection in the other side's ends
confirms, and both halves are divided further. An interval without a common end inside is a group:
the fewest tokens on both sides that spell the same bytes. All intervals of a chunk are divided at once.

Two tokens are linked if their bytes overlap. How many documents hold a linked pair of ids tells
how firmly the pair belongs together. These counts are answered by blocks of documents: a block asks for
each of its pairs once, so the frequent pairs of a corpus are shuffled once per block, not per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import merges
from tillroll.llm import text as tx
from tillroll.llm.jaccard import whole_groups
from tillroll.llm.store import saved

BLOCK_LINKS, ID_BITS = 2_000_000, 20
SIZES = ["n_a", "n_b", "n_groups", "n_links"]


class Pieces:
    """A vocabulary of sentence pieces with byte fallback, which puts a space before every text."""

    def __init__(self, file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=file)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.space = [self.model.piece_to_id("▁")]

    def encode(self, units: list[str]) -> list[list[int]]:
        """units: each starts with a space."""
        ids = self.model.encode([u[1:] for u in units], num_threads=1)
        return [own or self.space for own in ids]


def spelling(encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]) -> Callable[[list[str]], list[list[int]]]:
    """The same encoder, with -1 for units that its tokens don't spell."""

    def run(units: list[str]) -> list[list[int]]:
        return [ids if b"".join(map(pieces.__getitem__, ids)) == unit.encode() else [-1] for ids, unit in zip(encode(units), units, strict=True)]

    return run


def common_cuts(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side end a group. a, b: ascending ends of all texts' tokens; first_a, first_b: each text's first token, and one more. Both sides of a text end together."""
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    cut_a[first_a[1:][np.diff(first_a) > 0] - 1] = cut_b[first_b[1:][np.diff(first_b) > 0] - 1] = True
    open_ = np.stack([first_a[:-1], first_a[1:], first_b[:-1], first_b[1:]])
    while True:
        open_ = open_[:, (open_[1] - open_[0] > 1) & (open_[3] - open_[2] > 1)]
        if not open_.size:
            return cut_a, cut_b
        middle, halves, step = (open_[0] + open_[1]) // 2 - 1, [], 0
        while open_.size:
            near = middle + (-(step // 2) if step % 2 == 0 else step // 2 + 1)
            inside = (near >= open_[0]) & (near < open_[1] - 1)
            spot = np.searchsorted(b, a[np.where(inside, near, 0)])
            hit = np.flatnonzero(inside & (b[np.minimum(spot, len(b) - 1)] == a[np.where(inside, near, 0)]))
            if len(hit):
                left, right, end = open_[:, hit].copy(), open_[:, hit], near[hit] + 1
                cut_a[near[hit]] = cut_b[spot[hit]] = True
                left[1], left[3] = end, spot[hit] + 1
                halves += [left, np.stack([end, right[1], spot[hit] + 1, right[3]])]
            step += 1
            rest = np.ones(open_.shape[1], bool)
            rest[hit] = False
            rest &= step <= open_[1] - open_[0] + 2  # none left to try: a group
            open_, middle = open_[:, rest], middle[rest]
        open_ = np.concatenate(halves, axis=1) if halves else np.zeros((4, 0), np.int64)


def spelled_out(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, signs: list[str], size: int) -> tuple[list[str], np.ndarray]:
    """All groups as text, in parts, and where each token of the first side stands. signs: every id of both sides followed by each of its separators."""
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    before_b = np.cumsum(np.bincount(group_b, minlength=1)) - np.bincount(group_b, minlength=1)
    before_a = np.cumsum(np.bincount(group_a, minlength=1))
    place_a = np.arange(len(ids_a)) + before_b[group_a]
    code = np.zeros(len(ids_a) + len(ids_b), np.int64)
    code[place_a] = 2 * ids_a + cut_a
    code[np.arange(len(ids_b)) + before_a[group_b]] = 2 * (size + ids_b) + cut_b
    return list(map(signs.__getitem__, code.tolist())), place_a


def aligned(docs: DataFrame, tokenizer_a: str = "byte_bpe_50k.json", tokenizer_b: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """One row per document: the numbers of tokens, groups and links, ``groups`` as text (``a1,a2|b1;a3|b2``), and its distinct linked ``pairs`` (``id_a << 20 | id_b``) with how ``often`` each is linked.

    Both sides encode the text after a space; special tokens in a text are plain text. Null and empty texts, and
    texts that one side doesn't spell byte by byte, have no tokens. ``block`` numbers runs of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = merges.vocabulary(tx.tokenizer_file(tokenizer_a, folder), special=False), Pieces(tx.tokenizer_file(tokenizer_b, folder))
        known = [tx.Subwords(spelling(s.encode, s.bytes), 600_000) for s in (side_a, side_b)]
        width = [np.array([len(x) for x in s.bytes]) for s in (side_a, side_b)]
        size = len(side_a.bytes)
        signs = [f"{i}{end}" for n, ends in ((size, ",|"), (len(side_b.bytes), ",;")) for i in range(n) for end in ends]
        block, held = TaskContext.get().partitionId() << 24, 0
        for chunk in tx.chunks(batches):
            text = pc.binary_join_element_wise("", chunk["text"], " ")  # a space before each
            w = merges.units(pc.if_else(pc.equal(chunk["text"], ""), None, text))
            first, tokens = [], []
            for ids, n in (k.of(w) for k in known):
                first.append(np.concatenate([[0], np.cumsum(n)])[w.first])
                tokens.append(ids.astype(np.int64))
            odd = np.zeros(len(chunk), bool)
            for ids, at in zip(tokens, first, strict=True):
                odd[np.searchsorted(at, np.flatnonzero(ids < 0), "right") - 1] = True
            if odd.any():
                for k, at in enumerate(first):
                    size_of = np.diff(at)
                    tokens[k] = tokens[k][np.repeat(~odd, size_of)]
                    first[k] = np.cumsum(np.append(0, np.where(odd, 0, size_of)))
            ids_a, ids_b = tokens
            ends_a, ends_b = np.cumsum(width[0][ids_a]), np.cumsum(width[1][ids_b])
            cut_a, cut_b = common_cuts(ends_a, ends_b, *first)
            signed, place = spelled_out(ids_a, ids_b, cut_a, cut_b, signs, size)
            spots = np.append(place, len(signed))[first[0]].tolist()
            groups = ["".join(signed[i:j])[:-1] for i, j in zip(spots[:-1], spots[1:], strict=True)]

            # Two tokens share one stretch of bytes at most, so there is a link for each end of either side.
            marks = np.zeros((2, len(w.data) + 1), bool)
            marks[0, ends_a] = marks[1, ends_b] = True
            ends = np.flatnonzero(marks.any(axis=0))
            a, b = (np.cumsum(own)[ends] - own[ends] for own in marks)
            doc = np.searchsorted(first[0], a, "right") - 1
            n_links = np.bincount(doc, minlength=len(chunk))
            code = np.sort((doc << 2 * ID_BITS) + (ids_a[a] << ID_BITS) + ids_b[b])
            new = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)
            often, code = np.diff(np.append(new, len(code))), code[new]
            at = pa.array(np.searchsorted(code, np.arange(len(chunk) + 1) << 2 * ID_BITS), pa.int32())
            n_groups = np.diff(np.concatenate([[0], np.cumsum(cut_a)])[first[0]])
            if held > BLOCK_LINKS:
                block, held = block + 1, 0
            held += len(code)
            own = [np.diff(first[0]), np.diff(first[1]), n_groups, n_links, np.full(len(chunk), block)]
            lists = [pa.ListArray.from_arrays(at, pa.array(x, pa.int64())) for x in (code & ((1 << 2 * ID_BITS) - 1), often)]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], *(pa.array(x, pa.int64()) for x in own), pa.array(groups, pa.string()), *lists], names=["doc_id", *SIZES, "block", "groups", "pairs", "often"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, block long, groups string, pairs array<long>, often array<long>")


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Adds ``count_sum``, the sum over a document's links of how many documents hold their pair of ids, and ``n_best``, its links whose pair is the most frequent one of their first id, ties included.

    rows: a stored table of ``aligned``; each row counts as a document.
    """
    asked = saved(rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")))
    count = asked.groupBy("pair").agg(F.sum("n").alias("docs")).withColumn("a", F.shiftright("pair", ID_BITS))
    best = count.groupBy("a").agg(F.max("docs").alias("most"))
    count = count.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    answers = asked.select("block", "pair").join(count, "pair")
    kept = [c for c in rows.columns if c not in ("pairs", "often")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", None):
            block = np.asarray(table["block"])
            for b in np.unique(block).tolist():
                own = table.slice(int(np.searchsorted(block, b)), int((block == b).sum()))
                told = np.asarray(own["pair"].is_valid())
                pair, docs, top = (np.asarray(own[c].filter(pa.array(told))) for c in ("pair", "docs", "best"))
                order = np.argsort(pair)
                pair, docs, top = pair[order], docs[order], top[order].astype(bool)
                asking = own.filter(pa.array(~told)).combine_chunks()
                for part in (asking.slice(i, 4096) for i in range(0, len(asking), 4096)):
                    size = np.asarray(pc.list_value_length(part["pairs"]))
                    row, often = np.repeat(np.arange(len(part)), size), np.asarray(pc.list_flatten(part["often"]))
                    spot = np.searchsorted(pair, np.asarray(pc.list_flatten(part["pairs"])))
                    total, n_best = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                    np.add.at(total, row, often * docs[spot])
                    np.add.at(n_best, row, often * top[spot])
                    yield from part.select(kept).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total)).to_batches()

    both = rows.unionByName(answers, allowMissingColumns=True)
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes if c in kept) + ", n_best long, count_sum long"
    return both.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema).drop("block")
