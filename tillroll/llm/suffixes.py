"""Suffix arrays by induced sorting, on numpy arrays.

A suffix is leftmost-smaller if it is smaller than the next one and the suffix before it isn't. Once
these are sorted, two passes over the first bytes, upwards and downwards, induce the order of all
others; a pass takes a bucket's suffixes at once instead of one by one. The substrings between
leftmost-smaller positions are sorted by the same passes and named; the order of the named sequence
follows from combining ranks of twice as many names each time. Common prefixes are computed in the
order of the text.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.text import SpanHashes


def _spread(places: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends places to the buckets of their bytes, in order."""
    if len(places):
        byte = text[places]
        order = np.argsort(byte, kind="stable")
        ends = np.cumsum(np.bincount(byte, minlength=256))
        start = 0
        for b in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
            buckets[b].append(places[order[start : ends[b]]])
            start = ends[b]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def induced(text: np.ndarray, smaller: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in theirs."""
    given: list[list[np.ndarray]] = [[] for _ in range(256)]
    _spread(first, text, given)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    larger = []
    for b in range(256):
        done, queue = [], _joined(waiting[b])
        while len(queue):
            done.append(queue)
            before = queue[queue > 0] - 1
            before = before[~smaller[before]]
            same = text[before] == b
            _spread(before[~same], text, waiting)
            queue = before[same]
        larger.append(_joined(done))
        own = _joined(given[b])
        _spread(own[own > 0] - 1, text, waiting)
    waiting = [[] for _ in range(256)]
    out = []
    for b in range(255, -1, -1):
        done, queue = [], _joined(waiting[b])
        while len(queue):
            done.append(queue)
            before = queue[queue > 0] - 1
            before = before[smaller[before]]
            same = text[before] == b
            _spread(before[~same], text, waiting)
            queue = before[same]
        before = larger[b][::-1]
        before = before[before > 0] - 1
        _spread(before[smaller[before]], text, waiting)
        out += [_joined(done), larger[b][::-1]]
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, ordered by their first ``depth`` bytes at least."""
    if not len(text):
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    byte = text[ends]
    smaller = np.repeat(np.append(byte[1:] > byte[:-1], False), np.diff(ends, prepend=-1))
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(first):
        return induced(text, smaller, first)
    order = induced(text, smaller, first)
    place = np.full(len(text), -1)
    place[first] = np.arange(len(first))
    order = place[order]
    order = order[order >= 0]
    key = SpanHashes(text).of(first, np.append(first[1:] + 1, len(text)))[order]
    rank = np.empty(len(first), np.int64)
    rank[order] = np.cumsum(np.append(True, key[1:] != key[:-1]))
    width = 1
    while 2 * width < depth + 2 and rank.max() < len(rank):
        pair = rank * (len(rank) + 1)
        pair[:-width] += rank[width:]
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank[order] = np.cumsum(np.append(True, pair[1:] != pair[:-1]))
        width *= 2
    return induced(text, smaller, first[np.argsort(rank, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Permuted common prefixes: at each position, the bytes its suffix shares with the one before it in order.

    Where the neighbours of two positions are neighbours in order too, the prefix is one byte
    shorter than at the position before. Only the others are searched, by hashes of spans.
    """
    size, spans = len(text), SpanHashes(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    follows = np.zeros(size, bool)
    follows[1:] = (before[:-1] >= 0) & (before[1:] == before[:-1] + 1)
    follows[1:] &= text[:-1] == text[before[:-1]]
    head = np.flatnonzero(~follows)
    other = before[head]
    low, high = np.zeros(len(head), np.int64), np.where(other < 0, 0, size - np.maximum(head, other))
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = spans.of(head, head + middle) == spans.of(np.maximum(other, 0), np.maximum(other, 0) + middle)
        low, high = np.where(same & (other >= 0), middle, low), np.where(same, high, middle - 1)
    return np.repeat(low + head, np.diff(np.append(head, size))) - np.arange(size)


def repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the starts (a flag for each byte; length bytes must follow) have a common prefix of that length with another one."""
    order = suffix_array(text, length)
    alike = np.cumsum(common_prefixes(text, order)[order] < length)  # suffixes that begin alike have one number
    chosen = starts[order]
    out = np.zeros(len(text), bool)
    out[order] = chosen & (np.bincount(alike, chosen)[alike] > 1)
    return out
