"""Log-probabilities of documents under two models learned from other documents.

The base model knows the counts of whole words, over all training documents. Words that make up more
than half of ``FREQUENT`` of the tokens are counted apart and sent to every task; there are at most 2,000 of them.
All others meet their counts in buckets of words, and each bucket returns sums by document.

The second model reads subwords and predicts the next one with causal self-attention. Its first steps use
``FIRST_DOCS`` documents, so that all tasks start alike; then every task trains it on each window of its own part
of all training documents, and the results are averaged. The ``SYMBOLS - RARE`` most frequent subwords are predicted each by
itself; the others as one of ``RARE`` groups, and by their share of the group in all training documents.
Long texts are read in overlapping windows that score every subword once.

Words are known by 64-bit hashes. A-Z count as a-z. A null text counts as empty: one end token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import attention as at
from tillroll.llm import text as tx
from tillroll.llm.jaccard import whole_groups
from tillroll.llm.sampling import bounded, fold
from tillroll.llm.store import saved

FREQUENT, FIRST_DOCS = 0.001, 400
SYMBOLS, RARE = 2048, 16  # what the attention model tells apart, the end included; groups of rare subwords among them
BLOCK_WORDS, BLOCK_DOCS, BUCKET_WORDS = 4_000_000, 60_000, 8_000_000


def _subwords(tokenizer: str, folder: str | None) -> tuple[tx.Subwords, int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tx.tokenizer_file(tokenizer, folder))
    return tx.Subwords(lambda x: model.encode(x, num_threads=1)), model.get_piece_size()


def _ended(ids: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same sequences with an end after each."""
    return np.insert(ids, first[1:], end), first + np.arange(len(first))


WORD, SUBWORD, TOKENS = range(3)
STEPS = -1  # among the parameters: how many steps were made


def survey(docs: DataFrame, tokenizer: str, folder: str | None) -> DataFrame:
    """What the training documents hold: WORD, hashes of words that are frequent in some chunk, with their counts there; SUBWORD, counts of ids; TOKENS, how many words there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, size = _subwords(tokenizer, folder)
        total, words, tokens = np.zeros(size + 1, np.int64), Counter(), 0
        for chunk in tx.chunks(batches):
            w = tx.words(chunk["text"], lower=True)
            ids, _ = subwords.of(w)
            total += np.bincount(ids, minlength=size + 1)
            total[size] += len(chunk)
            key, n = np.unique(w.hash, return_counts=True)
            often = n > max(2, FREQUENT * len(w.hash))
            words.update(dict(zip(key[often].view(np.int64).tolist(), n[often].tolist(), strict=True)))
            tokens += len(w.hash)
        ids = np.flatnonzero(total)
        parts = [(WORD, np.array([*words], np.int64), np.array([*words.values()], np.int64)), (SUBWORD, ids, total[ids]), (TOKENS, np.zeros(1, np.int64), np.array([tokens]))]
        for kind, key, n in parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(n)], names=["kind", "id", "n"])

    return docs.select("text").mapInArrow(run, "kind int, id long, n long").groupBy("kind", "id").agg(F.sum("n").alias("n"))


def learned(docs: DataFrame, model: at.Model, own: np.ndarray, tokenizer: str, folder: str | None) -> DataFrame:
    """The model's parameters after training on every window of a task's documents, times the task's steps, summed over all tasks; with id STEPS, all steps. own: the symbol of every subword."""
    start = docs.sparkSession.sparkContext.broadcast((model, own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, size = _subwords(tokenizer, folder)
        (first_model, own), mine = start.value, start.value[0]
        for chunk in tx.chunks(batches):
            w = tx.words(chunk["text"], lower=True)
            ids, n = subwords.of(w)
            ids, first = _ended(ids, np.concatenate([[0], np.cumsum(n)])[w.first], size)
            inputs, target = at.windows(own[ids], first, SYMBOLS - 1, SYMBOLS)
            mine = at.trained(mine, inputs, np.where(target >= 0, own[ids][target], -1), rate=0.003, slowing=False)
        steps = mine.steps - first_model.steps
        if steps:
            flat = np.append(mine.flat().astype(np.float64) * steps, steps)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(flat) - 1), STEPS)), pa.array(flat)], names=["id", "n"])

    return docs.select("text").mapInArrow(run, "id long, n double").groupBy("id").agg(F.sum("n").alias("n"))


def postings(docs: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """By block of documents and bucket of words: hashes, training counts, and the documents that hold them. Bucket -1 has the block's ids, -2 the counts of frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        block, often = TaskContext.get().partitionId() << 24, np.zeros(len(frequent), np.int64)

        def flushed() -> Iterator[pa.RecordBatch]:
            ids, train = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
            before = np.cumsum([0, *(len(h[2]) for h in held)])
            word, doc = np.concatenate([h[0] for h in held]), np.concatenate([h[1] + b for h, b in zip(held, before, strict=False)])
            order = np.argsort(word, kind="stable")
            word, doc = word[order], doc[order]
            pair = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (doc[1:] != doc[:-1]))) if len(word) else np.zeros(0, np.int64)
            n = np.diff(np.append(pair, len(word)))
            word, doc = word[pair], doc[pair]
            new = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else pair
            key, size = word[new], np.diff(np.append(new, len(word)))
            seen = np.add.reduceat(n * train[doc], new) if len(new) else n
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(-1, block, ids.tobytes(), b"", b"", b"", b"")]
            for b in np.flatnonzero(np.diff(cut)).tolist():
                own = order[cut[b] : cut[b + 1]]
                posts = tx.ragged(new[own], size[own])
                rows.append((b, block, key[own].tobytes(), seen[own].astype("<u4").tobytes(), size[own].astype("<u2").tobytes(), doc[posts].astype("<u2").tobytes(), np.minimum(n[posts], 2**32 - 1).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if k < 2 else pa.binary()) for k, x in enumerate(zip(*rows, strict=True))], names=["bucket", "block", "a", "b", "c", "d", "e"])

        for chunk in tx.chunks(batches):
            w, train = tx.words(chunk["text"], lower=True), np.asarray(chunk["train"])
            spot = np.minimum(np.searchsorted(frequent, w.hash), max(0, len(frequent) - 1))
            common = frequent[spot] == w.hash if len(frequent) else np.zeros(len(w.hash), bool)
            often += np.bincount(spot[common & train[w.doc]], minlength=len(frequent))[: len(frequent)]
            if held and (sum(len(h[0]) for h in held) + len(w.hash) > BLOCK_WORDS or sum(len(h[2]) for h in held) + len(chunk) > BLOCK_DOCS):
                yield from flushed()
                held, block = [], block + 1
            held.append((w.hash[~common], w.doc[~common], np.asarray(chunk["doc_id"]), train.astype(np.int64)))
        if held:
            yield from flushed()
        yield pa.RecordBatch.from_arrays([pa.array([-2]), pa.array([block]), pa.array([often.tobytes()]), *[pa.array([b""])] * 4], names=["bucket", "block", "a", "b", "c", "d", "e"])

    return docs.mapInArrow(run, "bucket long, block long, a binary, b binary, c binary, d binary, e binary")


def met(posts: DataFrame) -> DataFrame:
    """By block: sums of log10(count + 1) and numbers of known tokens for its documents; with block -1, a bucket's distinct training words and their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", None):
            bucket = np.asarray(table["bucket"])
            for b in np.unique(bucket).tolist():
                own = table.slice(int(np.searchsorted(bucket, b)), int((bucket == b).sum()))
                a, n, size, doc, times = ([np.frombuffer(x, t) for x in own[c].to_pylist()] for c, t in zip("abcde", ("<u8", "<u4", "<u2", "<u2", "<u4"), strict=True))
                key, back = np.unique(np.concatenate(a), return_inverse=True)
                count = np.bincount(back, np.concatenate(n), len(key))
                rows, done = [(-1, np.array([(count > 0).sum(), count.sum()], np.float64).tobytes(), b"")], 0
                for k, block in enumerate(own["block"].to_pylist()):
                    c = np.repeat(count[back[done : done + len(a[k])]], size[k])
                    done += len(a[k])
                    rows.append((block, np.bincount(doc[k], times[k] * np.log10(c + 1)).tobytes(), np.bincount(doc[k], times[k] * (c > 0)).astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["block", "sums", "known"])

    return posts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "block long, sums binary, known binary")


def by_document(ids: DataFrame, sums: DataFrame) -> DataFrame:
    """doc_id, rest and rest_known: what the buckets say, summed up for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", None):
            block = np.asarray(table["block"])
            for b in np.unique(block).tolist():
                own = table.slice(int(np.searchsorted(block, b)), int((block == b).sum())).to_pylist()
                doc = np.frombuffer(next(r["ids"] for r in own if r["ids"]), np.int64)
                total, known = np.zeros(len(doc)), np.zeros(len(doc), np.int64)
                for r in own:
                    if r["sums"]:
                        s, k = np.frombuffer(r["sums"]), np.frombuffer(r["known"], "<u4")
                        total[: len(s)] += s
                        known[: len(k)] += k
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(total), pa.array(known)], names=["doc_id", "rest", "rest_known"])

    rows = ids.unionByName(sums, allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, "doc_id long, rest double, rest_known long")


def symbols(counts: np.ndarray) -> np.ndarray:
    """The symbol of every subword; the last one is the end. Frequent subwords are symbols of their own, the others are dealt by frequency."""
    order, single = np.argsort(-counts[:-1], kind="stable"), SYMBOLS - 1 - RARE
    own = np.zeros(len(counts), np.int64)
    own[order[:single]] = np.arange(min(single, len(order)))
    mass = np.cumsum(counts[order[single:]] + 1)
    own[order[single:]] = single + np.minimum(RARE - 1, mass * RARE // (mass[-1] + 1))
    own[-1] = SYMBOLS - 1
    return own


def scored(docs: DataFrame, folds: int = 7, held_out: int = 2, tokenizer: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row; learns from all folds but one."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (fold(F.col("doc_id"), folds) != held_out).alias("train"))
    subwords, size = _subwords(tokenizer, folder)
    seen = saved(survey(docs.where("train"), tokenizer, folder))
    words = seen.where(F.col("kind") == TOKENS).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = seen.where((F.col("kind") == WORD) & (F.col("n") > FREQUENT / 2 * words)).select("id").collect()  # at most 2 / FREQUENT
    frequent = np.sort(np.array([r[0] for r in often], np.int64).view(np.uint64))
    counted, counts = seen.where(F.col("kind") == SUBWORD).toPandas(), np.zeros(size + 1, np.int64)  # at most the vocabulary
    counts[counted["id"]] = counted["n"]
    own = symbols(counts)
    share = np.log10((counts + 1) / np.bincount(own, counts + 1, SYMBOLS)[own])

    begin = tx.words(bounded(docs.where("train"), FIRST_DOCS, "doc_id").select("text").toArrow()["text"].combine_chunks(), lower=True)
    ids, n = subwords.of(begin)
    ids, first = _ended(ids, np.concatenate([[0], np.cumsum(n)])[begin.first], size)
    inputs, target = at.windows(own[ids], first, SYMBOLS - 1, SYMBOLS)
    model = at.trained(at.begun(np.bincount(own, counts, SYMBOLS)), inputs, np.where(target >= 0, own[ids][target], -1), 400)
    trained = saved(learned(docs.where("train"), model, own, tokenizer, folder)).orderBy("id").toPandas()["n"].to_numpy()  # a row per parameter
    if len(trained):
        model = model.with_values(trained[1:] / trained[0])
    model = model._replace(means=({}, {}))

    posts = saved(postings(docs, frequent, max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), words // BUCKET_WORDS)))
    often = sum((np.frombuffer(r[0], np.int64) for r in posts.where("bucket = -2").select("a").toLocalIterator()), np.zeros(len(frequent), np.int64))
    sums = saved(met(posts.where("bucket >= 0")))
    distinct, tokens = np.sum([np.frombuffer(r[0]) for r in sums.where("block = -1").select("sums").toLocalIterator()] or [np.zeros(2)], axis=0)
    ends = int(counts[size])
    total, kinds = int(tokens) + int(often.sum()) + ends, int(distinct) + int((often > 0).sum()) + (ends > 0)
    rest = by_document(posts.where("bucket = -1").select("block", F.col("a").alias("ids")), sums.where("block >= 0")).groupBy("doc_id").agg(F.max("rest").alias("rest"), F.max("rest_known").alias("rest_known"))
    shared = spark.sparkContext.broadcast((frequent, often, own, share, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n_often, own, share, model = shared.value
        subwords, size = _subwords(tokenizer, folder)
        for chunk in tx.chunks(batches):
            w = tx.words(chunk["text"], lower=True)
            spot = np.minimum(np.searchsorted(words, w.hash), max(0, len(words) - 1))
            c = np.where(words[spot] == w.hash, n_often[spot], 0) if len(words) else np.zeros(len(w.hash), np.int64)
            ids, n = subwords.of(w)
            ids, first = _ended(ids, np.concatenate([[0], np.cumsum(n)])[w.first], size)
            kind, score = own[ids], share[ids]
            inputs, target = at.windows(kind, first, SYMBOLS - 1, SYMBOLS)
            p = model.log_probabilities(inputs, np.where(target >= 0, kind[target], -1))
            score[target[target >= 0]] += p[target >= 0] / np.log(10)
            text = np.repeat(np.arange(len(chunk)), np.diff(first))
            own_rows = [np.diff(w.first) + 1, np.bincount(w.doc, c > 0, len(chunk)).astype(np.int64) + (ends > 0), np.bincount(w.doc, np.log10(c + 1), len(chunk)) + np.log10(ends + 1), np.bincount(text, score, len(chunk))]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["train"], *map(pa.array, own_rows)], names=["doc_id", "train", "n_tokens", "known", "sum", "score"])

    rows = docs.mapInArrow(run, "doc_id long, train boolean, n_tokens long, known long, sum double, score double").join(rest, "doc_id", "left")
    base = F.col("sum") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(total + kinds + 1)))
    return rows.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", (F.col("known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
