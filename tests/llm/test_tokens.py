"""Subword encoding and alignment against the tokenizer libraries and a plain walk over both token sequences."""

import collections
import os
import random

import pytest
from tokenizers import Tokenizer

from tillroll.llm import alignment, merges
from tillroll.llm.store import saved

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "\r", ";\r", "é", "'s", "'ll", "1", "२", "<|endoftext|>", "…", " ", " ", "\x1c", "!", "中文", "😀", "x" * 50, "▁", "\u0000"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that mix white space, scripts, contractions and strings of special tokens."""
    r = random.Random(4)
    mixed = ["".join(r.choice(PARTS) for _ in range(r.randrange(1, 25))) for _ in range(1500)]
    return dict(enumerate([None, "", " ", "  ", "x" * 20_000, *mixed, mixed[0]]))


@pytest.fixture(scope="module")
def library():
    return lambda: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def frame(spark, texts):
    rows = [(i, t, "en", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, block long").repartition(3)


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, texts, library):
    got = {r.doc_id: r for r in merges.decoded(merges.encoded(frame(spark, texts))).collect()}
    assert sorted(got) == sorted(texts)
    model = library()
    for i, text in texts.items():
        assert got[i].ids == model.encode(text or "", add_special_tokens=False).ids, text
        assert got[i].text == (text or "")


def test_long_and_short_words_merge_alike():
    words = merges.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(5)
    for _ in range(300):
        word = "".join(r.choice("aeinrst") for _ in range(r.randrange(1, 33)))
        ids = words.first[list(word.encode())].tolist()
        assert words.encode([word]) == [merges.merged(ids, words.ranks, words.made.tolist())]


def plain_alignment(a, b):
    """Groups and links of two lists of (id, length), token by token."""
    spans = []
    for side in (a, b):
        at, own = 0, []
        for i, n in side:
            own.append((i, at, at + n))
            at += n
        spans.append(own)
    links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
    ends = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *ends], ends, strict=False)]
    return ";".join(groups), len(groups), links


def test_alignment_matches_a_plain_walk(spark, texts, library):
    texts = {i: t for i, t in texts.items() if i != 4 and i < 700}
    model, pieces = library(), alignment.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model.encode_special_tokens = True
    words = merges.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, held = {}, collections.Counter()
    for i, text in texts.items():
        a = [(k, len(words.bytes[k])) for k in model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, len(pieces.bytes[k])) for k in pieces.model.encode(text)] if text else []
        if text and b"".join(pieces.bytes[k] for k, _ in b) != (" " + text).encode():
            a = b = []
        want[i] = (len(a), len(b), *plain_alignment(a, b))
        held.update(set(want[i][4]))
    assert any(t and not want[i][0] for i, t in texts.items()) and any(w[3] < min(w[:2]) for w in want.values())
    best = collections.Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    rows = saved(alignment.aligned(frame(spark, texts)))
    got = {r.doc_id: r for r in alignment.with_link_counts(rows).collect()}
    assert sorted(got) == sorted(texts)
    for i, (n_a, n_b, groups, n_groups, links) in want.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, len(links), groups), texts[i]
        assert r.count_sum == sum(held[x] for x in links) and r.n_best == sum(held[x] == best[x[0]] for x in links)


def test_empty_tables(spark):
    empty = frame(spark, {0: "a"}).limit(0)
    assert merges.decoded(merges.encoded(empty)).count() == 0
    assert alignment.with_link_counts(saved(alignment.aligned(empty))).count() == 0
