"""Personal data found by seeds and by the contexts that seeds stand in.

Seeds are identifiers that have a fixed form: e-mail addresses, IP addresses, payment cards with a
valid check digit and international phone numbers. The words around them are lexical patterns
("call me at _", "_ is my number"). Patterns and the instances that they surround form a graph:
Spark scores a pattern by how sure its instances are, and an instance by how sure its patterns are,
several times over, so that what one pattern finds leads to the next. What stands in a sure pattern and looks like its kind, but has no fixed form
(a phone number without a country code, "name at host dot com"), is an identifier too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.store import saved

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
CHAIN = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier without a fixed form: a run of seven digits and more, or an address spelt out.
LOOSE = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])|(?<![^\s<(\"'])[A-Za-z0-9._%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})*", re.ASCII)
BEFORE, AFTER = re.compile(r"(\S+)\s+(\S+)\s*$"), re.compile(r"\s*(\S+)")
CONTEXT = 80  # characters looked at on either side

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        if at >= done:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := EMAIL.match(text, start)):
                done = m.end()
                yield "email", start, done
        at = text.find("@", max(done, at + 1))


def _ips(text: str) -> Iterator[Span]:
    for m in CHAIN.finditer(text):
        if m[0].count(".") >= 3:
            parts, at = m[0].split("."), m.start()
            for k in range(0, len(parts) - 3, 4):
                own = parts[k : k + 4]
                size = sum(map(len, own)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in own):
                    yield "ip", at, at + size
                at += size + 1


def seeds(text: str) -> list[Span]:
    """Identifiers of a fixed form, by start and then kind; leftmost first and without overlaps within a kind."""
    found = [*_emails(text), *_ips(text)]
    for m in CARD.finditer(text):
        if 12 <= len(m[0]) <= 37 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def loose(text: str, known: list[Span]) -> list[Span]:
    """Possible identifiers outside the known spans: digits or address."""
    taken = [(a, b) for _, a, b in known]
    spans = [("email" if re.search(r"[A-Za-z]", m[0]) else "number", *m.span()) for m in LOOSE.finditer(text)]
    return [s for s in spans if not any(a < s[2] and s[1] < b for a, b in taken)]


def patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the word before with the one after."""
    left, right = BEFORE.search(text[max(0, start - CONTEXT) : start].lower()), AFTER.match(text[end : end + CONTEXT].lower())
    return ([f"{left[1]} {left[2]} _"] if left else []) + ([f"{left[2]} _ {right[1]}"] if left and right else [])


def without(text: str | None, spans: str | None) -> str | None:
    """The text with its kind in place of each span; spans that overlap are masked as one, by the first one's kind."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end in (x.split(":") for x in spans.split(",")):
        if int(start) >= done:
            out += [text[done : int(start)], f"[{kind.upper()}]"]
        done = max(done, int(end))
    return "".join([*out, text[done:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, sightings array<struct<kind:string, start:long, end:long, instance:string, seed:boolean, pattern:string>>"


def sightings(docs: DataFrame) -> DataFrame:
    """Per row: counts and spans of the seeds, and every sighting of a seed or possible identifier in a pattern. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, t) for n, t in (("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("base", pa.string()))])
        seen = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("instance", pa.string()), ("seed", pa.bool_()), ("pattern", pa.string())]))
        for chunk in tx.chunks(batches):
            rows = []
            for doc, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True):
                base = seeds(text or "")
                own = [(s, True) for s in base] + [(s, False) for s in loose(text or "", base)]
                base_text = joined(base)
                rows.append({"doc_id": doc, **{f"n_{k}": sum(s[0] == k for s in base) for k in KINDS}, "base_sha256": hashlib.sha256(base_text.encode()).hexdigest(), "base": base_text, "sightings": [{"kind": k, "start": a, "end": b, "instance": text[a:b], "seed": sure, "pattern": p} for (k, a, b), sure in own for p in patterns(text, a, b)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*kinds, ("sightings", seen)]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)


def fitting(kind: str, learned: str) -> Column:
    """Whether a possible identifier looks like what a pattern stands for."""
    return (F.col(kind) == "email") == (F.col(learned) == "email")


def sure_patterns(seen: DataFrame, rounds: int = 3, least: float = 0.5, support: int = 3) -> DataFrame:
    """Patterns whose instances are mostly identifiers of one kind: pattern, kind and score.

    Seeds are certain. In each round, a pattern's score is the mean confidence of its distinct instances, with one
    doubtful instance added; it is sure from ``least`` on, if ``support`` of them are identifiers. What
    stands in sure patterns is then an identifier too, as certain as the surest of them, and supports further
    patterns in the next round, also such as no seed stands in. Of equal kinds the last by name counts.
    """
    edges = saved(seen.groupBy("pattern", "instance", "kind", "seed").count().drop("count"))
    # Patterns that only seeds stand in find nothing.
    able = edges.groupBy("pattern").agg(F.count("*").alias("n"), F.bool_and("seed").alias("known")).where((F.col("n") >= support) & ~F.col("known"))
    graph = saved(edges.join(able.drop("known"), "pattern"))
    certain, open_ = graph.where("seed").select("pattern", "n", F.col("kind").alias("learned"), F.lit(1.0).alias("trust")), graph.where(~F.col("seed"))
    votes = certain
    for left in reversed(range(rounds)):
        scores = votes.groupBy("pattern", "n", "learned").agg(F.count("*").alias("votes"), F.round(F.sum("trust") / (F.col("n") + 1), 9).alias("score")).where((F.col("votes") >= support) & (F.col("score") >= least))
        sure = saved(scores.groupBy("pattern").agg(F.max(F.struct("score", "learned")).alias("best")).select("pattern", "best.learned", "best.score"))
        if left:
            found = open_.join(sure, "pattern").where(fitting("kind", "learned")).groupBy("instance", "kind").agg(F.max(F.struct("score", "learned")).alias("best"))
            votes = certain.unionByName(open_.join(found, ["instance", "kind"]).select("pattern", "n", "best.learned", F.col("best.score").alias("trust")))
    return sure


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """One row per document: counts and checksum of the seeds, and all spans with those found by patterns (``kind:start:end``, code points, end exclusive). A null text has none."""
    found = saved(sightings(docs))
    seen = found.select("doc_id", F.explode("sightings").alias("s")).select("doc_id", "s.*")
    sure = sure_patterns(seen, **options)
    more = (
        seen.where(~F.col("seed")).join(sure, "pattern").where(fitting("kind", "learned"))
        .groupBy("doc_id", "start", "end").agg(F.max_by("learned", F.struct("score", "learned")).alias("kind"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("more"))
    )
    order = F.array(*map(F.lit, KINDS))
    span = F.transform(F.filter(F.split("base", ","), lambda x: x != ""), lambda x: F.struct(F.split(x, ":")[1].cast("long").alias("start"), F.array_position(order, F.split(x, ":")[0]).alias("k"), F.split(x, ":")[2].cast("long").alias("end")))
    extra = F.transform(F.coalesce("more", F.array()), lambda x: F.struct(x["start"].alias("start"), F.array_position(order, x["kind"]).alias("k"), x["end"].alias("end")))
    spans = F.transform(F.array_sort(F.concat(span, extra)), lambda x: F.concat_ws(":", order[(x["k"] - 1).cast("int")], x["start"], x["end"]))
    return found.join(more, "doc_id", "left").select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_join(spans, ",")).alias("spans"), F.size(F.coalesce("more", F.array())).cast("long").alias("n_learned"))


def masked(docs: DataFrame, **options) -> DataFrame:
    """The same rows and columns, with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each identifier; ``n_chars``, where there is such a column, follows the text."""
    spans = saved(find_personal_data(docs, **options).where("spans != ''").select("doc_id", F.col("spans").alias("_spans")).distinct())

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(t, s) for t, s in zip(texts, spans, strict=True)])

    found = docs.hint("merge").join(spans, docs["doc_id"].cast("long") == spans["doc_id"], "left").select(*(docs[c] for c in docs.columns), "_spans")
    text = F.when(F.col("_spans").isNotNull(), mask("text", F.when(F.col("_spans").isNotNull(), F.col("_spans")))).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.when(F.col("_spans").isNotNull(), F.length(text)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    return found.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))
