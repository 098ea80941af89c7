"""Document quality by tokenizer fertility.

A public subword vocabulary splits ordinary prose into pieces of a typical length, rarely falls back
to single bytes, and spreads over many different pieces. Junk departs from this: markup and symbol
noise give very short pieces, foreign or damaged encodings fall back to bytes, and repetition lowers
the entropy of the pieces. Lists and noise made of symbols are told by the symbols' share. Each language, or else script, has a band for every measure; a document
outside a band of its own is rejected.

Base rules are counted beside the measures: words, repeated lines, repeated 8-word windows and symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx


class Band(NamedTuple):
    """What a document must keep to, for the default vocabulary.

    Entropy is in bits, for ENTROPY_AT pieces and more. Shorter texts can't reach it: each halving
    takes ENTROPY_STEP off. Under ENTROPY_FROM pieces the text's length itself bounds the entropy, and
    the least one is the same share of that bound, log2 of the pieces, as at ENTROPY_FROM.
    """

    least_chars: float  # characters per piece
    most_chars: float
    most_bytes: float  # share of pieces that are single bytes
    least_entropy: float
    most_symbols: float = 0.05  # per character of words; prose with some markup stays under 0.03


ENTROPY_AT, ENTROPY_STEP, ENTROPY_FROM = 3000, 0.15, 300
#: Bands by script, the one with most letters; a language given in ``bands`` goes first.
BANDS = {
    "latin": Band(1.2, 7.0, 0.05, 6.43),
    "greek": Band(0.6, 5.0, 0.3, 4.5),
    "cyrillic": Band(1.0, 6.0, 0.1, 5.5),
    "arabic": Band(0.7, 4.0, 0.4, 4.0),
    "devanagari": Band(0.5, 4.0, 0.6, 4.0),
    "hangul": Band(0.3, 3.0, 0.9, 3.5),
    "cjk": Band(0.3, 3.0, 0.9, 3.5),
    "other": Band(0.2, 8.0, 1.0, 3.0),
}
#: Each script's part of the code points below 65536.
SCRIPTS = {"latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F)], "greek": [(0x370, 0x3FF)], "cyrillic": [(0x400, 0x52F)], "arabic": [(0x600, 0x6FF)], "devanagari": [(0x900, 0x97F)], "hangul": [(0xAC00, 0xD7A3)], "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF)]}
SYMBOLS = b"#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_pieces long, chars_per_piece double, byte_share double, entropy double, script string"


def _totals(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of values[at[i] : at[i + 1]]."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at]
    return sums[1:] - sums[:-1]


def repeat_words(w: tx.Words, size: int = 8) -> np.ndarray:
    """Per text, the words that lie in a window of so many words found twice or more in it."""
    at, key = tx.windows(w, size)
    key = tx.mix(key ^ w.doc[at].astype(np.uint64)) if len(at) else key
    _, back, n = np.unique(key, return_inverse=True, return_counts=True)
    twice = at[n[back] > 1] if len(at) else at
    cover = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + size, -1)
    return _totals(np.cumsum(cover[:-1]) > 0, w.first)


def repeat_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier one."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    held = [x for x in lines if x.strip(" \t\n\x0b\x0c\r")]
    return len(held) - len(set(held))


def scripts(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The script with most letters in each text, ``other`` without any."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    names = list(SCRIPTS)
    table = np.full(1 << 16, len(names), np.uint8)
    for k, name in enumerate(names):
        for a, b in SCRIPTS[name]:
            table[a : b + 1] = k
    kind = table[np.minimum(points, 0xFFFF)]
    counts = np.stack([_totals(kind == k, begins) for k in range(len(names))])
    return [names[k] if n else "other" for k, n in zip(counts.argmax(axis=0).tolist(), counts.max(axis=0).tolist(), strict=True)]


def entropies(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits of each text's distribution of pieces; at: where its pieces start."""
    n = np.diff(at)
    key = np.sort((np.repeat(np.arange(len(n)), n) << 32) | ids)
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(key)))
    doc = key[new] >> 32
    return np.bincount(doc, -count * np.log2(count / n[doc]) / n[doc], len(n))


def measured(docs: DataFrame, tokenizer: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Adds the measures to every row. Null texts count as empty; without a word all measures are 0."""
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tx.tokenizer_file(tokenizer, folder))
        subwords = tx.Subwords(lambda x: model.encode(x, num_threads=1))
        single = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        symbol = np.isin(np.arange(256), list(SYMBOLS))
        for chunk in tx.chunks(batches):
            w = tx.words(chunk["text"])
            ids, sizes = subwords.of(w)
            at = np.concatenate([[0], np.cumsum(sizes)])[w.first]
            letters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
            chars, pieces = _totals(letters[w.end] - letters[w.start], w.first), np.diff(at)
            lines = [repeat_lines(x or "") for x in chunk["text"].to_pylist()]
            own = [np.diff(w.first), chars, _totals(symbol[w.data], w.offsets), lines, repeat_words(w), pieces, chars / np.maximum(pieces, 1), _totals(single[ids], at) / np.maximum(pieces, 1), entropies(ids, at), scripts(w.data, w.offsets)]
            kept = [chunk.column(k) for k in range(chunk.num_columns)]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(x, pa.string() if n == "script" else pa.float64() if n in ("chars_per_piece", "byte_share", "entropy") else pa.int64()) for n, x in zip(names, own, strict=True)], names=[*chunk.schema.names, *names])

    if clash := set(names) & set(docs.columns):
        docs = docs.drop(*clash)
    return docs.mapInArrow(run, ", ".join(f"`{k}` {t}" for k, t in docs.dtypes) + ", " + MEASURES)


def judged(docs: DataFrame, bands: dict[str, Band] | None = None, **options) -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept``.

    base_failed: fewer than 20 words, or over 30 % of the words in repeated 8-word windows. kept:
    not base_failed, and inside the bands of the document's language, where ``bands`` names the value
    of a ``lang`` column, or of its script.
    """
    table = {**BANDS, **(bands or {})}
    key = F.col("script")
    if "lang" in docs.columns and (own := [x for x in table if x not in BANDS]):
        key = F.when(F.col("lang").isin(own), F.col("lang")).otherwise(key)
    lookup = F.create_map(*[x for k, b in table.items() for x in (F.lit(k), F.array(*map(F.lit, map(float, b))))])
    band = lookup[key]
    halvings = F.greatest(F.lit(0.0), F.log2(F.lit(float(ENTROPY_AT)) / F.greatest("n_pieces", F.lit(ENTROPY_FROM))))
    bound = F.least(F.lit(1.0), F.log2(F.col("n_pieces").cast("double")) / math.log2(ENTROPY_FROM))
    varied = F.col("entropy") >= (band[3] - ENTROPY_STEP * halvings) * bound
    plain = F.col("n_symbols") <= band[4] * F.col("word_chars")
    fits = F.col("chars_per_piece").between(band[0], band[1]) & (F.col("byte_share") <= band[2]) & varied & plain
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured(docs, **options).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
