"""Arrow text columns as numpy arrays of words, hashes and subword ids.

Operators that read whole texts inside tasks share these helpers. A chunk holds about a million
bytes of text, or one longer text, so that memory doesn't follow the size of a batch. A null text
counts as an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
_STOP_KIND = np.array([-1 if chr(b) in ".," else b < 128 and chr(b).isalnum() for b in range(256)], np.int8)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most CHUNK_BYTES of text each, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row, done = 0, 0
        while row < len(ends):
            until = max(row + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
            yield batch.slice(row, until - row)
            row, done = until, int(ends[until - 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text starts (one more at the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    at = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            size = max(2 * CHUNK_BYTES, len(data) + 1)
            for k, base in enumerate((_BASE, _BASE_INVERSE)):
                _powers[k] = np.full(size, base, np.uint64)
                _powers[k][0] = 1
                np.cumprod(_powers[k], out=_powers[k])
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * _powers[1][start]
        return mix(raw ^ (np.asarray(end - start).astype(np.uint64) << np.uint64(40)))


class Words(NamedTuple):
    """The words of a chunk: runs of anything but space and the controls 9 to 13."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts in data
    start: np.ndarray  # of each word
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray  # row of the word's text
    first: np.ndarray  # each text's first word; one more at the end


def words(column: pa.Array, lower: bool = False, plain: bool = False, stops: bool = False) -> Words:
    """lower: A-Z count as a-z; all else stays as it is. plain: all of ASCII but letters and digits parts words. stops: runs of points and commas next to these are words too."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    if plain:
        data = _PLAIN[data]
    inside, cuts = ~_BLANK[data], offsets
    if stops:
        kind = _STOP_KIND[data]
        cuts = np.concatenate([offsets, np.flatnonzero(kind[1:] * kind[:-1] < 0) + 1])
    border = np.ones(len(data) + 1, bool)
    border[1:] = ~inside
    border[cuts] = True
    start = np.flatnonzero(inside & border[:-1])
    border[:-1] = ~inside
    border[cuts] = True
    border[-1] = True
    end = np.flatnonzero(inside & border[1:]) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, end, SpanHashes(data).of(start, end), doc, np.searchsorted(start, offsets))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and 64-bit hash of each run of size words within one text."""
    at = np.arange(max(0, len(w.start) - size + 1))
    at = at[w.doc[at] == w.doc[at + size - 1]] if len(at) else at
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + w.hash[at + k]
    return at, mix(total)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[i] to start[i] + length[i] - 1 of every i, one after the other."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def tokenizer_file(name: str, folder: str | None) -> str:
    """A vocabulary file in the folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Subwords:
    """Subword ids of words; a distinct word is encoded once as long as it is remembered.

    ``encode`` gives a list of ids for each word, or the ids of all words and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]] | tuple[np.ndarray, np.ndarray]], remember: int = 300_000):
        self.encode, self.remember = encode, remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.used = np.zeros(1 << 16, np.int32), 0
        self.at, self.n = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _room(self, array: np.ndarray, size: int) -> np.ndarray:
        return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])

    def of(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        if len(self.known) > self.remember:
            self._forget()
        distinct, where, back = np.unique(w.hash, return_index=True, return_inverse=True)
        keys, known = distinct.tolist(), self.known
        row = np.fromiter(map(known.get, keys, repeat(-1)), np.int64, len(keys))
        if len(new := np.flatnonzero(row < 0)):
            raw = w.data.tobytes()
            ids = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(w.start[where[new]].tolist(), w.end[where[new]].tolist(), strict=True)])
            ids, sizes = ids if isinstance(ids, tuple) else (np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids)))
            row[new] = np.arange(len(known), len(known) + len(new))
            self.at, self.n = self._room(self.at, len(known) + len(new)), self._room(self.n, len(known) + len(new))
            self.n[row[new]], self.at[row[new]] = sizes, self.used + np.cumsum(sizes) - sizes
            self.flat = self._room(self.flat, self.used + len(ids))
            self.flat[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            known.update(zip((keys[i] for i in new.tolist()), row[new].tolist(), strict=True))
        row = row[back]
        return self.flat[ragged(self.at[row], self.n[row])], self.n[row]
