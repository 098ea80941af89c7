"""The export's CSV dialect against a brute-force reader, plus malformed-record handling."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from tillroll.sources import staged as dialect
from tillroll.sources.tables import STAGED_FILES_SCHEMA

NUMBER = {"bigint": re.compile(r"[+-]?[0-9]+"), "double": re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")}
KINDS = ["string", "string", "string", "bigint", "string", "double", "double", "string"]


def brute_force_fields(record: str):
    """Split one record by hand; None when it is malformed."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, text = i + 1, []
            while True:
                k = record.find('"', j)
                if k < 0:
                    return None
                text.append(record[j:k])
                if k + 1 < n and record[k + 1] == '"':
                    text.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(text))
            if i < n and record[i] != ",":
                return None
        else:
            k = record.find(",", i)
            raw = record[i:] if k < 0 else record[i:k]
            if '"' in raw:
                return None
            fields.append(None if raw == "" else raw)
            i = n if k < 0 else k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    if len(fields) != 8:
        return None
    out = []
    for v, kind in zip(fields, KINDS):
        if kind == "string":
            out.append(v)
        elif v is None or v == "":
            out.append(None)
        elif not NUMBER[kind].fullmatch(v):
            return None
        else:
            out.append(int(v) if kind == "bigint" else float(v))
    return tuple(out)


def brute_force_records(content: bytes):
    pieces = content.decode("latin-1").split("\r")
    if pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces = pieces[:-1]
    return pieces[1:]


def latest(folder):
    rows = pq.read_table(f"{folder}/staged_files.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["file_name"] not in best or r["staged_at"] > best[r["file_name"]]["staged_at"]:
            best[r["file_name"]] = r
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    staged = spark.read.parquet(f"{source}/staged_files.parquet")
    expected_rows, expected_bad, counts = [], set(), {}
    for name, r in latest(source).items():
        records = brute_force_records(r["content"])
        counts[name] = len(records)
        for i, rec in enumerate(records, start=1):
            parsed = brute_force_fields(rec)
            if parsed is None:
                expected_bad.add((name, i, rec))
            else:
                expected_rows.append(parsed)
    bad = {tuple(r) for r in dialect.quarantine_bad_records(staged).collect()}
    assert bad == expected_bad
    got_counts = {r.file_name: r.record_count for r in dialect.count_staged_records(staged).collect()}
    assert got_counts == counts
    good_files = sorted({n for n in counts} - {b[0] for b in expected_bad})
    good_rows = []
    for name in good_files:
        good_rows += [brute_force_fields(rec) for rec in brute_force_records(latest(source)[name]["content"])]
    got = [tuple(r) for r in dialect.scan_invoice_csv(staged, good_files).collect()]
    assert sorted(got, key=repr) == sorted(good_rows, key=repr)


# Made-up uploads for the test, some deliberately broken.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
GOOD = HEADER + '\r1,A,"MUG, RED",2,1/1/21 8:00,1.5,12,France\r,B,"SAY ""HI""",,,,,\r'
BAD = HEADER + "\r1,A,MUG,oops,1/1/21 8:00,1.5,12,France\r2,A,MUG,1,1/1/21 8:00,1.5\r"


def staged_rows(spark, rows):
    return spark.createDataFrame(rows, STAGED_FILES_SCHEMA)


def test_dialect_details(spark):
    t = dt.datetime(2024, 1, 1)
    staged = staged_rows(
        spark,
        [
            ("good.csv", t, GOOD.encode("latin-1")),
            ("good.csv", t - dt.timedelta(days=1), b"older upload"),
            ("bad.csv", t, BAD.encode("latin-1")),
            ("header.csv", t, (HEADER + "\r").encode()),
            ("lf.csv", t, (HEADER + "\n1,A,B,1,x,1,1,x\n").encode()),
        ],
    )
    rows = [tuple(r) for r in dialect.scan_invoice_csv(staged, ["good.csv", "header.csv", "lf.csv"]).collect()]
    assert sorted(rows, key=repr) == sorted(
        [("1", "A", "MUG, RED", 2, "1/1/21 8:00", 1.5, 12.0, "France"), (None, "B", 'SAY "HI"', None, None, None, None, None)],
        key=repr,
    )
    with pytest.raises(Exception, match="malformed record 1 in bad.csv"):
        dialect.scan_invoice_csv(staged, ["bad.csv"]).count()
    audit = {r.file_name: r for r in dialect.load_audit(staged, t).collect()}
    assert (audit["bad.csv"].status, audit["bad.csv"].row_count, audit["bad.csv"].row_parsed) == ("LOAD_FAILED", 0, 2)
    assert audit["bad.csv"].first_error_message == "1,A,MUG,oops,1/1/21 8:00,1.5,12,France"
    assert (audit["good.csv"].status, audit["good.csv"].row_count) == ("LOADED", 2)
    assert (audit["header.csv"].status, audit["header.csv"].row_count) == ("LOADED", 0)
    assert (audit["lf.csv"].status, audit["lf.csv"].row_parsed) == ("LOADED", 0)
    with pytest.raises(dialect.EmptyStageError):
        dialect.count_staged_records(staged, ["header.csv", "lf.csv"])
