"""Language identification by cross-parsing.

For every language, a suffix automaton holds all substrings of a sample of its text. A document is
parsed into phrases with each automaton: a phrase runs as long as the text read since its start occurs
in the sample, and then the next one begins. The closer the languages, the longer the phrases; the
language with the fewest phrases for the length wins.

Text is read as the UTF-8 bytes of its lower-case letters, with one space for all between them, so that
letters of any script stay apart. The samples hold
``SAMPLE_CHARS`` characters a language at most, in passages from documents of any length. Documents are parsed whole, in
blocks so that a task reads many places at once; no phrase crosses a block's end.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.sampling import about, fold

SAMPLE_CHARS, SAMPLE_DOCS, BLOCK = 12_000, 40, 512
SPACE = 0x20
PAD, OTHER = 0, 1  # symbols before those of a sample's bytes


class Parser(NamedTuple):
    languages: list[str]
    letter: np.ndarray  # each code point's lower case, or a space
    mark: np.ndarray  # whether a code point is only a mark on a letter
    symbol: list[np.ndarray]  # by language, of each byte; OTHER for those that its sample lacks
    steps: list[np.ndarray]  # next state and whether a phrase ended, by state and symbol


def letters() -> tuple[np.ndarray, np.ndarray]:
    """The lower case of every code point that is a letter or a mark on one, a space for all others; and which are marks."""
    table, mark = np.full(0x110000, SPACE, np.uint32), np.zeros(0x110000, bool)
    for i, c in enumerate(map(chr, range(len(table)))):
        mark[i] = unicodedata.category(c)[0] == "M"
        if c.isalpha() or mark[i]:
            table[i] = ord(c.lower()[0])
    return table, mark


def normal(text: str, letter: np.ndarray) -> str:
    return " ".join(letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)].tobytes().decode("utf-32-le").split())


def automaton(text: list[int], width: int) -> np.ndarray:
    """Steps of the suffix automaton of a sequence of symbols: twice the next state, plus one where a new phrase starts."""
    moves, link, size, last = [{}], [-1], [0], 0
    for c in text:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        size.append(size[last] + 1)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if size[to] == size[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                size.append(size[at] + 1)
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    steps = np.ones((len(moves), width), np.int32)
    for c, to in moves[0].items():
        steps[:, c] = 2 * to + 1  # the symbol that doesn't fit starts the next phrase
    for state, out in enumerate(moves):
        for c, to in out.items():
            steps[state, c] = 2 * to
    steps[:, PAD] = 2 * np.arange(len(moves))
    return steps.reshape(-1)


def filled(passages: list[str]) -> str:
    """A sample with equal parts of all passages; what short ones leave free goes to the longer ones."""
    out = ""
    for k, passage in enumerate(sorted(passages, key=len)):
        out += passage[: (SAMPLE_CHARS - len(out)) // (len(passages) - k)]
    return out


def learned(docs: DataFrame) -> Parser:
    """docs: text and lang of labelled documents."""
    (letter, mark), size = letters(), F.length("text")
    usable = docs.where("lang is not null").where(size > 0)
    sizes = usable.groupBy("lang").agg(F.count("*"), F.avg(F.least(size, F.lit(SAMPLE_CHARS)))).collect()  # one row a language
    chosen = F.lit(False)
    for lang, n, mean in sizes:
        chosen = chosen | ((F.col("lang") == lang) & about(max(SAMPLE_DOCS, math.ceil(SAMPLE_CHARS / mean)), n, F.col("doc_id")))
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(size - SAMPLE_CHARS, F.lit(0)) + 1)
    passage = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    passages: dict[str, list[str]] = {lang: [] for lang in sorted(r["lang"] for r in sizes)}
    for r in usable.where(chosen).select("doc_id", "lang", passage).orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        passages[r["lang"]].append(normal(r["text"], letter) + " ")
    texts = {lang: filled(own) for lang, own in passages.items()}
    parser = Parser(list(texts), letter, mark, [], [])
    for text in texts.values():
        raw = np.frombuffer(text.encode(), np.uint8)
        own, symbol = np.unique(raw), np.full(256, OTHER, np.uint8)
        symbol[PAD], symbol[own] = PAD, np.arange(len(own)) + 2
        parser.symbol.append(symbol)
        parser.steps.append(automaton(symbol[raw].tolist(), len(own) + 2))
    return parser


def phrases(parser: Parser, data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Phrases by language and text; first: where each text's bytes start."""
    n = np.diff(first)
    blocks = -(-n // BLOCK)
    text = np.repeat(np.arange(len(n)), blocks)
    start = np.repeat(first[:-1], blocks) + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    length = np.minimum(BLOCK, first[text + 1] - start)
    grid = np.full((BLOCK, len(text)), PAD, np.uint8)
    grid[tx.ragged(np.zeros(len(text), np.int64), length), np.repeat(np.arange(len(text)), length)] = data[tx.ragged(start, length)]
    out = np.zeros((len(parser.steps), len(n)))
    for k, (symbol, steps) in enumerate(zip(parser.symbol, parser.steps, strict=True)):
        width = np.int32(symbol.max() + 1)
        state, ends = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
        for row in grid:
            to = steps[state * width + symbol[row]]
            ends += to & 1
            state = to >> 1
        out[k] = np.bincount(text, ends, len(n))
    return out


def identified(docs: DataFrame, parser: Parser) -> DataFrame:
    """doc_id, lang_pred and score of every row: ``und`` and 0 for a null text or one without letters. Of equally good languages the first by name wins.

    The score is the winner's share if every phrase more makes a language e times less likely.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, "und"], object)
        for chunk in tx.chunks(batches):
            data, offsets = tx.utf8(chunk["text"])
            points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            marks = own.mark[points]
            points = own.letter[points]
            blank = points == SPACE
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            raw = np.frombuffer(points[keep].tobytes().decode("utf-32-le").encode(), np.uint8)
            size = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)  # bytes of each letter
            place = np.concatenate([[0], np.cumsum(keep * size)])[at]
            letters = np.diff(np.concatenate([[0], np.cumsum(~blank & ~marks)])[at])
            best, score = np.full(len(chunk), len(own.languages)), np.zeros(len(chunk))
            if own.languages:
                n = phrases(own, raw, place)
                best = np.where(letters > 0, n.argmin(axis=0), best)
                score = np.where(letters > 0, 1 / np.exp(n.min(axis=0) - n).sum(axis=0), 0.0)
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learns from all folds of the documents but one, and adds whether a row is in that one."""
    out = fold(F.col("doc_id"), folds) == held_out
    return identified(docs, learned(docs.where(~out))).select("doc_id", out.alias("held_out"), "lang_pred", "score")
