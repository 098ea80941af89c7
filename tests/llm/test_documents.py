"""Operators on documents against plain Python versions, and on odd and empty tables."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import attention, fertility, jaccard, language, mixing, packing, passages, personal, scoring, suffixes, toxicity
from tillroll.llm import text as tx

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def invented(n=300, seed=3):
    """Made-up texts: random words from a few templates, with small changes and shared passages."""
    r = random.Random(seed)
    base = [[str(r.randrange(60)) for _ in range(r.choice([3, 5, 6, 20, 60, 120]))] for _ in range(20)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "a b"), (4, "A  b"), (5, "b a")]
    for i in range(6, n):
        w = list(r.choice(base))
        for _ in range(r.randrange(5)):
            w[r.randrange(len(w))] = r.choice(["x", "y.", "é", "Q"])
        rows.append((i, " ".join(w + (r.choice(base)[: r.randrange(1, 30)] if r.random() < 0.3 else []))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_similar_documents_match_all_pairs(spark):
    rows = invented()
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_suffix_array_and_common_prefixes():
    r = random.Random(3)
    for _ in range(100):
        raw = bytes(r.choice(b"aabc\x00") for _ in range(r.randrange(1, 150)))
        text = np.frombuffer(raw, np.uint8)
        order = suffixes.suffix_array(text, 1000)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = suffixes.common_prefixes(text, order)
        assert shared[order].tolist() == [0, *(len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:]))]


@pytest.mark.parametrize("most", [passages.SHARD, 3])
def test_repeated_passages_match_counted_strings(spark, most):
    rows, size = invented(60), 14
    raw = {i: (t or "").encode() for i, t in rows}
    seen = collections.Counter(x[k : k + size] for x in raw.values() for k in range(len(x) - size + 1))
    for r in passages.remove_repeats(frame(spark, rows), size, 4, most).collect():
        x = raw[r.doc_id]
        gone = {j for k in range(len(x) - size + 1) if seen[x[k : k + size]] > 1 for j in range(k, k + size)}
        kept = bytes(b for k, b in enumerate(x) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(x), len(gone), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == sum(k - 1 not in gone for k in gone)


def test_passage_in_many_texts_fills_no_shard(spark):
    r = random.Random(5)
    own = lambda: "".join(r.choices("abcdefgh ", k=80))
    shared = own()
    docs = frame(spark, [(i, own() + shared + own()) for i in range(200)])
    _, parts = passages.dealt(passages.segments(docs, 40, 8), 20)
    assert parts.where("crowd is not null").count() >= 200
    assert parts.groupBy("shard").count().agg(F.max("count")).first()[0] <= 20
    got = passages.remove_repeats(docs, 40, 8, 20).collect()
    assert all(80 <= x.n_removed < 90 and x.n_spans == 1 for x in got)


def test_word_scores_match_counts(spark):
    rows = invented()
    words = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in rows}
    train = {i for i in words if zlib.crc32(str(i).encode()) % 7 != 2}
    count = collections.Counter(w for i in train for w in words[i])
    total = sum(count.values())
    for r in scoring.scored(frame(spark, rows)).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(count[w] > 0 for w in own), total, r.doc_id not in train)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
        assert r.score < 0


def test_document_model_learns_from_every_window(spark):
    _, size = scoring._subwords("piece_bpe_32k.model", None)
    own = scoring.symbols(np.ones(size + 1, np.int64))
    start = attention.begun(np.bincount(own, minlength=scoring.SYMBOLS))
    docs = frame(spark, [(i, "a " * 6000) for i in range(2)]).coalesce(1)
    n = {r.id: r.n for r in scoring.learned(docs, start, own, "piece_bpe_32k.model", None).collect()}
    assert n[scoring.STEPS] == -(-2 * -(-6001 // attention.STRIDE) // 128)
    assert len(n) == len(start.flat()) + 1


def test_packing_keeps_every_token_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    rows = invented()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(frame(spark, rows), 64).toPandas()
    for i, text in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[got.doc_id == i].sort_values("piece").ids_crc32.tolist() == [zlib.crc32(ids[k : k + 64].tobytes()) for k in range(0, len(ids), 64)]
    placed = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (placed.cumsum() - got.length == got.offset).all()
    assert placed.sum().max() <= 64
    least = max(got.length.sum() / 64, (got.length > 32).sum())  # no two pieces over half a sequence share one
    assert got.sequence_id.nunique() <= 1.05 * least + 1


def test_words_of_many_tasks_are_encoded_once_and_as_the_library_does():
    from tokenizers import Tokenizer

    file = tx.tokenizer_file("word_bpe_49k.json", None)
    model = Tokenizer.from_file(file)
    mark = next(iter(model.get_added_tokens_decoder().values())).content
    words = ["one", mark, "two" + mark, "", mark + mark + "x", *(f"w{i}" for i in range(600))]
    ids, sizes = packing._encoder(file)(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [model.encode(w, add_special_tokens=False).ids for w in words]
    assert packing._subwords(file) is packing._subwords(file)


def test_packing_keeps_to_every_capacity(spark):
    pieces = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (F.col("id") % 50 + 1).alias("length"))
    for rule in ("norm", "dot"):
        packed = packing.pack(pieces, 100, max_docs=3, rule=rule).groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("length").alias("t")).toPandas()
        assert packed.n.max() <= 3 and packed.t.max() <= 100 and packed.n.sum() == 200


def test_seeds_match_plain_patterns():
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(p.isdigit() and int(p) <= 255 for p in text.split(".")), "card": 12 <= len(digits) <= 19 and personal.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    r = random.Random(1)
    for _ in range(5000):
        text = "".join(r.choice("1234567890120.@-+ a(.@b_,") for _ in range(r.choice([8, 20, 40])))
        want = [(k, *m.span()) for k, p in kinds.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert personal.seeds(text) == sorted(want, key=lambda s: (s[1], personal.KINDS.index(s[0])))


def test_contexts_of_seeds_find_other_numbers(spark):
    # made-up numbers
    rows = [(i, f"you can call me at +1 555 010 {1000 + i} today") for i in range(8)] + [(99, "you can call me at 555 010 7777 today"), (100, "it weighs about 555 010 7777 grams")]
    got = {r.doc_id: r.spans for r in personal.find_personal_data(frame(spark, rows)).collect()}
    assert got[99] == "phone:19:31" and got[100] == ""
    assert personal.without("call +1 555 now", "phone:5:11") == "call [PHONE] now"


def test_finds_lead_to_further_patterns(spark):
    # made-up numbers: those in the second sentence never stand beside a seed
    seeds = [f"you can call me at +1 555 010 {1000 + i} today" for i in range(30)]
    both = [text for i in range(4) for text in (f"you can call me at 555 020 {1000 + i} today", f"his pager has number 555 020 {1000 + i} since")]
    docs = frame(spark, list(enumerate([*seeds, *both, "his pager has number 555 030 7777 since", "the part has order 555 030 8888 now"])))
    for rounds, spans in ((1, ""), (3, "phone:21:33")):
        got = {r.doc_id: r.spans for r in personal.find_personal_data(docs, rounds=rounds).collect()}
        assert (got[38], got[39]) == (spans, "")


def test_personal_data_columns_match_seeds(spark, odd_documents):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for r in personal.find_personal_data(odd_documents).collect():
        base = personal.seeds(texts[r.doc_id])
        assert [r[f"n_{k}"] for k in personal.KINDS] == [sum(s[0] == k for s in base) for k in personal.KINDS]
        assert r.base_sha256 == hashlib.sha256(personal.joined(base).encode()).hexdigest()
        spans = [(k, int(a), int(b)) for k, a, b in (x.split(":") for x in r.spans.split(",") if x)]
        assert set(base) <= set(spans) and spans == sorted(spans, key=lambda s: (s[1], personal.KINDS.index(s[0])))


def test_weights_meet_entropy_and_repetition_limit(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") < 3000, "x").when(F.col("id") < 3900, "y").otherwise("z").alias("source"))
    shares = {r.source: r.weight for r in mixing.mixed(docs, None, entropy=1.0).select("source", "weight").distinct().collect()}
    assert -sum(w * math.log(w) for w in shares.values()) == pytest.approx(1.0, abs=1e-3)
    drawn = mixing.mixed(docs, 3.0).groupBy("source").agg(F.countDistinct("doc_id").alias("d"), F.count("*").alias("n"), F.first("repeats").alias("r")).toPandas().set_index("source")
    assert drawn.d.sum() == 4000 and drawn.r.max() == pytest.approx(3, abs=1e-3)
    assert (drawn.n / drawn.d - drawn.r).abs().max() < 0.05


def test_held_out_languages_and_toxicity(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = language.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = toxicity.toxicity(docs, labels).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    rate = dict(map(tuple, scored))
    assert rate[0] < 0.02 and rate[1] > 0.7


def made_up_language(lang, letters, first, words, seed):
    """Twelve documents of random words from the letters, made up for the test."""
    r = random.Random(seed)
    known = ["".join(r.choices(letters, k=r.randrange(2, 7))) for _ in range(80)]
    return [(first + i, " ".join(r.choices(known, k=words)), lang) for i in range(12)]


def assert_all_identified(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).collect()}
    assert got == {i: lang for i, _, lang in rows}


def test_languages_with_only_long_texts_are_learned(spark):
    assert_all_identified(spark, made_up_language("aa", "abcdefgh", 0, 50, 1) + made_up_language("bb", "abcdefgh", 100, 4000, 2))


def test_languages_with_rare_letters_stay_apart(spark):
    many = "".join(map(chr, range(0x4E00, 0x4E00 + 130)))
    rows = made_up_language("many", many, 0, 400, 1)
    greek = made_up_language("greek", "αβγδεζηθ", 100, 3, 2)
    other = str.maketrans("αβγδεζηθ", "бгджзийл")
    rows += greek + [(i + 100, text.translate(other), "cyrillic") for i, text, _ in greek]
    assert_all_identified(spark, rows)


def test_texts_of_marks_alone_have_no_language(spark):
    rows = made_up_language("aa", "abcdefgh", 0, 50, 1)
    docs = spark.createDataFrame([*rows, (50, "\u0301 \u0308 12", None), (51, "e\u0301", None), (52, None, "aa")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).where("doc_id >= 50").collect()}
    assert got == {50: "und", 51: "aa", 52: "und"}


def test_fertility_rejects_noise_and_keeps_prose(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = fertility.judged(docs).join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").where("not base_failed")
    found = {(r.quality, r.kept) for r in judged.select("quality", "kept").distinct().collect()}
    assert found == {(0, False), (1, True)}


def test_fertility_rejects_short_noise(spark):
    # made-up junk beside a made-up note
    names = "river stone market winter garden letter bridge candle harbour meadow copper violin thunder pepper window saddle lantern orchard ribbon barrel anchor feather".split()
    texts = [
        " | ".join(names),
        " ".join(w + "%&#"[i % 3] * 3 for i, w in enumerate(names)),
        " ".join(random.Random(1).choices(["sale", "now", "buy", "here"], k=60)),
        "We walked along the harbour before breakfast, and the baker gave us two warm rolls because her oven had finished early that Sunday.",
    ]
    got = fertility.judged(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r.n_pieces < fertility.ENTROPY_FROM for r in got] == [True] * 4
    assert [(r.base_failed, r.kept) for r in got] == [(False, False)] * 3 + [(False, True)]


OPERATORS = {
    "personal": personal.find_personal_data, "masked": personal.masked, "fertility": fertility.judged, "jaccard": jaccard.similar_documents, "scoring": scoring.scored,
    "packing": packing.pack_documents, "passages": passages.remove_repeats, "language": language.identify_languages, "mixing": mixing.mixed,
    "toxicity": lambda d: toxicity.toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd_documents, name):
    n = OPERATORS[name](odd_documents).count()
    assert n >= odd_documents.count()
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0
