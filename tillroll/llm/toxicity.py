"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon is learned first: words and beginnings of words (for inflected insults) that occur in many
toxic documents and in few others. The features are
how dense its words are, how many different ones there are, how often one stands near a word that
addresses the reader, and the rates of capitals, exclamation marks, other punctuation and words with
symbols inside. Boosted trees turn them into a score, and isotonic regression on further documents turns
that into a probability. Lexicon, trees and calibration each have their own labelled documents, of
which ``LEXICON_ROWS`` and ``MODEL_ROWS`` are used at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.sampling import bounded, fold
from tillroll.llm.store import saved

LEXICON_ROWS, MODEL_ROWS, LEXICON_WORDS = 6000, 20_000, 500
#: Words that address the reader, in English, French, German and Spanish.
YOU = "you your yours yourself u ur tu toi ton ta tes vous votre vos du dich dir dein deine ihr euch ti tus usted ustedes vosotros".split()
NEAR = 5
FEATURES = ["hits", "hit_rate", "different_hits", "hits_near_you", "you_rate", "capitals", "exclamations", "punctuation", "obfuscated", "log_words"]

_BYTE = np.arange(256)
_CAPITAL, _LETTER = (_BYTE >= 65) & (_BYTE <= 90), ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) | (_BYTE > 127)
_MARK = np.isin(_BYTE, list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_MASK = np.isin(_BYTE, list(b"0123456789@$*#!|"))


def forms(w: tx.Words) -> list[np.ndarray]:
    """Hashes of every word and of its first 5 and 4 bytes."""
    spans = tx.SpanHashes(w.data)
    return [w.hash, *(spans.of(w.start, np.minimum(w.end, w.start + n)) for n in (5, 4))]


def lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of forms in at least 1 % of the toxic texts and five times as frequent there as in others.

    sample: text and label (1: toxic). Only the chosen hashes reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            w = tx.words(chunk["text"], lower=True, plain=True)
            own, toxic = forms(w), np.asarray(chunk["label"]) > 0.5
            key, n = np.unique(np.concatenate(own), return_inverse=True)
            pair = np.unique(n * len(chunk) + np.tile(w.doc, len(own)))
            word, bad = pair // len(chunk), toxic[pair % len(chunk)]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *(pa.array(np.bincount(word[x], minlength=len(key)), pa.int64()) for x in (bad, ~bad))], names=["key", "hit", "miss"])

    toxic, others = sample.agg(F.count_if(F.col("label") > 0.5), F.count_if(F.col("label") <= 0.5)).first()
    counts = sample.mapInArrow(run, "key long, hit long, miss long").groupBy("key").agg(F.sum("hit").alias("hit"), F.sum("miss").alias("miss"))
    odds = (F.col("hit") / max(1, toxic)) / ((F.col("miss") + 0.5) / max(1, others))
    best = counts.where((F.col("hit") >= 4) & (F.col("hit") >= 0.01 * toxic) & (odds >= 5)).orderBy(odds.desc(), "key").limit(LEXICON_WORDS)
    return np.sort(np.array([r["key"] for r in best.collect()], np.int64).view(np.uint64))


def features(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """doc_id and FEATURES of every row. A null text counts as empty, with zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        you = tx.words(pa.array([" ".join(YOU)])).hash
        for chunk in tx.chunks(batches):
            w = tx.words(chunk["text"], lower=True, plain=True)
            data, _ = tx.utf8(chunk["text"])
            count = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
            hit, address = np.logical_or.reduce([np.isin(x, words) for x in forms(w)]), np.isin(w.hash, you)
            near = np.concatenate([[0], np.cumsum(address)])
            spot = np.arange(len(hit))
            low, high = np.maximum(w.first[w.doc], spot - NEAR), np.minimum(w.first[w.doc + 1], spot + NEAR + 1)
            pairs = np.unique(np.stack([w.doc[hit].astype(np.uint64), w.hash[hit]]), axis=1)[0].astype(np.int64)
            inside = np.zeros(len(data), bool)
            inside[1:-1] = _MASK[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]
            n, size = np.maximum(1, np.diff(w.first)), np.maximum(1, np.diff(w.offsets))
            hits = count(hit, w.first)
            own = [hits, hits / n, np.bincount(pairs, minlength=len(chunk)), count(hit & (near[high] > near[low]), w.first), count(address, w.first) / n, count(_CAPITAL[data], w.offsets) / size, count(data == 33, w.offsets) / size, count(_MARK[data], w.offsets) / size, count(inside, w.offsets) / n, np.log1p(np.diff(w.first))]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], *(pa.array(np.asarray(x, float)) for x in own)], names=["doc_id", *FEATURES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted of every row; labels: doc_id and toxic (0 or 1), of which the held-out fold isn't read."""
    own = labels.where("toxic is not null").where(fold(F.col("doc_id"), folds) != held_out).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("label")).dropDuplicates(["doc_id"])
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10))
    first = bounded(own.where(part < 3), LEXICON_ROWS, "doc_id")
    words = lexicon(saved(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(first), "doc_id").select("text", "label")))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(saved(features(docs, words)))
    known = saved(rows.join(F.broadcast(bounded(own.where(part >= 3), MODEL_ROWS, "doc_id")), "doc_id").select("doc_id", *FEATURES, "label")).coalesce(4)
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    out = fold(F.col("doc_id"), folds) == held_out
    if known.select("label").distinct().count() < 2:  # nothing to tell apart
        return rows.select("doc_id", out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(known.where(part < 7))
    raw = vector_to_array("probability")[1].alias("raw")
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(trees.transform(known.where(part >= 7)).select(raw, "label"))
    scored = steps.transform(trees.transform(rows).select("doc_id", raw))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prediction") * 0.999 + F.col("raw") * 0.001))  # the trees' order within a step
    return scored.select("doc_id", out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
