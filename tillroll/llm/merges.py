"""Byte-level BPE encoding and decoding of whole texts.

A vocabulary splits a text into words and lists which pairs of neighbouring tokens merge, by rank.
Always the leftmost pair of the lowest rank merges next. A segment tree over the neighbouring pairs
of a word keeps that pair at its root: a merge changes three of its leaves and the nodes above them,
so a word of n bytes takes time in proportion to n log n, however long it is.

Texts are cut before spaces that follow other characters, where no token and no word reaches across.
Such a unit is encoded once in a task, as long as it is remembered. The short words of all new units
merge together: their trees are rows of one array.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx

NONE, SHORT = 1 << 62, 33  # no merge; longest word in bytes that merges together with others
# Words of ASCII texts: how the vocabulary splits them, without its classes of other letters and digits.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
_SPACE = np.array([b == 0x20 or 9 <= b <= 13 or 0x1C <= b <= 0x1F for b in range(256)])


def merged(ids: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """What is left of a word's tokens when no pair of neighbours has a rank. ranks: of pairs; made: the token that the pair of each rank becomes."""
    n = len(ids)
    if n < 2:
        return ids
    ids, width = list(ids), 1 << (n - 2).bit_length()
    tree = [NONE] * (2 * width)
    for i in range(n - 1):
        rank = ranks.get((ids[i], ids[i + 1]))
        if rank is not None:
            tree[width + i] = rank * n + i  # of equal ranks the leftmost is the smallest
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        k = width + i
        tree[k] = value
        while k > 1:
            k >>= 1
            low = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == low:
                return
            tree[k] = low

    def pair(i: int, j: int) -> int:
        rank = ranks.get((ids[i], ids[j]))
        return NONE if rank is None else rank * n + i

    while tree[1] != NONE:
        rank, i = divmod(tree[1], n)
        gone, left = after[i], before[i]
        ids[i], right = made[rank], after[gone]
        ids[gone], after[i] = -1, right
        if gone < n - 1:
            put(gone, NONE)
        if right < n:
            before[right] = i
        put(i, pair(i, right) if right < n else NONE)
        if left >= 0:
            put(left, pair(left, i))
    return [x for x in ids if x >= 0]


def merged_together(ids: np.ndarray, pairs: np.ndarray, made: np.ndarray) -> np.ndarray:
    """The same for many short words, one a row, with -1 behind each; merged tokens leave -1 too. pairs: in order, ``a << 20 | b``, with the rank in the lowest 20 bits of 60."""
    count, width = len(ids), 1 << max(0, ids.shape[1] - 2).bit_length()
    ids = np.concatenate([ids, np.full((count, 2), -1)], axis=1)
    size, codes = ids.shape[1], pairs >> 20
    after = np.tile(np.arange(1, size + 1), (count, 1))
    before = after - 2

    def ranked(a: np.ndarray, b: np.ndarray, place: np.ndarray) -> np.ndarray:
        code = np.where(b < 0, -1, (a << 20) + b)
        spot = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        return np.where(codes[spot] == code, ((pairs[spot] & 0xFFFFF) << 6) + place, NONE)

    tree = np.full((count, 2 * width), NONE)
    reach = min(width, size - 1)
    tree[:, width : width + reach] = ranked(ids[:, :reach], ids[:, 1 : reach + 1], np.arange(reach))
    for k in range(width - 1, 0, -1):
        tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
    row = np.arange(count)
    while len(row := row[tree[row, 1] != NONE]):
        rank, i = tree[row, 1] >> 6, tree[row, 1] & 63
        gone, left = after[row, i], before[row, i]
        right = after[row, gone]
        ids[row, i], ids[row, gone] = made[rank], -1
        after[row, i], before[row, right] = right, i
        own = ranked(ids[row, i], ids[row, right], i)
        first = left < 0
        left = np.where(first, i, left)
        spots = [width + gone, width + left, width + i]
        for spot, value in zip(spots, (NONE, np.where(first, own, ranked(ids[row, left], ids[row, i], left)), own), strict=True):
            inside = spot < 2 * width  # the last token of a full row has no pair
            tree[row[inside], spot[inside]] = value if np.isscalar(value) else value[inside]
        for _ in range(width.bit_length() - 1):
            spots = [np.minimum(spot, 2 * width - 1) >> 1 for spot in spots]
            for spot in spots:
                tree[row, spot] = np.minimum(tree[row, 2 * spot], tree[row, 2 * spot + 1])
    return ids[:, :-2]


class Vocabulary:
    """A byte-level BPE vocabulary with its way of splitting texts into words. special: whether the strings of special tokens become those tokens."""

    def __init__(self, file: str, special: bool = True):
        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids = model["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): r for r, (a, b, _) in reversed(list(enumerate(pairs)))}
        self.made = np.array([c for _, _, c in pairs])
        self.pairs = np.sort([(a << 40) + (b << 20) + r for (a, b), r in self.ranks.items()])
        whole, letters = Tokenizer.from_file(file), byte_letters()
        self.split = whole.pre_tokenizer.pre_tokenize_str
        self.first = np.array([ids[c] for c in letters])
        self.special = {t.content: i for i, t in whole.get_added_tokens_decoder().items()} if special else {}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        byte = {ord(c): b for b, c in enumerate(letters)}
        self.bytes = [b""] * whole.get_vocab_size()
        for token, i in ids.items():
            self.bytes[i] = bytes(byte[ord(c)] for c in token)
        for i, t in whole.get_added_tokens_decoder().items():
            self.bytes[i] = t.content.encode()
        self.letters = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.sizes = np.array([*map(len, self.bytes)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, units: list[str]) -> list[list[int]]:
        """Token ids of each unit."""
        if self.marks and any(map(self.marks.search, units)):
            parts = [self.marks.split(u) for u in units]  # every other part is a special token
            plain = iter(self.encode_plain([p for own in parts for p in own[::2]]))
            return [[i for k, p in enumerate(own) for i in ([self.special[p]] if k % 2 else next(plain))] for own in parts]
        return self.encode_plain(units)

    def encode_plain(self, units: list[str]) -> list[list[int]]:
        words = [[*map(len, ASCII_WORD.findall(u))] if u.isascii() else [len(w) for w, _ in self.split(u)] for u in units]
        length = np.array([n for own in words for n in own], np.int64)
        start = np.cumsum(length) - length
        flat = self.first[np.frombuffer("".join(units).encode(), np.uint8)]
        for low, high in ((1, 5), (5, 9), (9, 17), (17, SHORT)):
            own = np.flatnonzero((length > low) & (length <= high))
            for part in (own[i : i + 4000] for i in range(0, len(own), 4000)):
                at = start[part][:, None] + np.arange(high)
                inside = np.arange(high) < length[part][:, None]
                ids = merged_together(np.where(inside, flat[np.minimum(at, len(flat) - 1)], -1), self.pairs, self.made)
                flat[at[inside]] = ids[inside]
        for i in np.flatnonzero(length > SHORT).tolist():
            ids = merged(flat[start[i] : start[i] + length[i]].tolist(), self.ranks, self.made.tolist())
            flat[start[i] : start[i] + length[i]] = np.append(ids, np.full(length[i] - len(ids), -1))
        ends = np.cumsum([0, *map(sum, words)])
        kept = np.concatenate([[0], np.cumsum(flat >= 0)])[ends].tolist()
        flat = flat[flat >= 0].tolist()
        return [flat[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)]

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, one after the other, and how many each has."""
        n = self.sizes[ids]
        return self.letters[tx.ragged(self.starts[ids], n)], n


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself where it is printable in Latin-1, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


@lru_cache(maxsize=2)
def vocabulary(file: str, special: bool = True) -> Vocabulary:
    return Vocabulary(file, special)


def units(column: pa.Array) -> tx.Words:
    """Texts cut before each space that doesn't follow white space."""
    data, offsets = tx.utf8(column)
    blank = _SPACE[data]
    # Other white space starts with C2, E1, E2 or E3; so do some characters after which a cut would be right as well.
    wide = np.zeros(len(data) + 2, bool)
    wide[1:-1] = data == 0xC2
    wide[2:] |= (data >= 0xE1) & (data <= 0xE3)
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = (data[1:] == 0x20) & ~blank[:-1] & ~wide[: len(data)][:-1]
    border[offsets] = True
    start = np.flatnonzero(border[:-1])
    end = np.append(start[1:], len(data))[: len(start)]
    return tx.Words(data, offsets, start, end, tx.SpanHashes(data).of(start, end), np.searchsorted(offsets, start, "right") - 1, np.searchsorted(start, offsets))


def encoded(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """doc_id and ``ids`` of every row's whole text. The strings of special tokens become those tokens. A null text counts as empty and has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tx.Subwords(vocabulary(tx.tokenizer_file(tokenizer, folder)).encode, 600_000)
        for chunk in tx.chunks(batches):
            w = units(chunk["text"])
            ids, n = known.of(w)
            ends = np.concatenate([[0], np.cumsum(n)])[w.first]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Adds ``text``, what the ids spell, to rows with doc_id and ids; bytes that are no UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tx.tokenizer_file(tokenizer, folder))
        for part in (b.slice(i, 256) for b in batches for i in range(0, len(b), 256)):
            raw, n = words.spelled(np.asarray(part["ids"].flatten()))
            ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum([0, *pc.fill_null(pc.list_value_length(part["ids"]), 0).to_pylist()])].tolist()
            raw = raw.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
