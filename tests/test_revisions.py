"""Restated revenue, gaps in invoice numbers and reorder levels against plain Python."""

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from tillroll.operators import numbering, restatements, stock
from tillroll.plans.star import RetailStar
from tillroll.sources.tables import STAGED_FILES_SCHEMA

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r"


def made_up_uploads(seed):
    """Uploads made up for the test: (name, time, rows or None for a broken file); rows are (invoice, month, quantity, described)."""
    r = random.Random(seed)
    out, when = [], dt.datetime(2022, 3, 1)
    for _ in range(30):
        when += dt.timedelta(hours=r.choice([1, 5, 30]))
        rows = [(r.choice(["", "1", "2", "3", "4"]), r.randrange(1, 4), r.choice([-1, 1, 2]), r.random() < 0.8) for _ in range(r.randrange(5))]
        out.append((r.choice("abc"), when, None if r.random() < 0.2 else rows))
    return out


def as_csv(rows):
    if rows is None:
        return HEADER + "1,A,MUG,1,1/1/22 8:00,1.5,12,France\r1,A,MUG,many,1/1/22 8:00,1.5,12,France\r"
    return HEADER + "".join(f"{i},A,{'MUG' if described else ''},{q},{m}/3/22 8:00,1.25,12,France\r" for i, m, q, described in rows)


def day_by_day(uploads):
    """The figures at the end of every day, by applying one upload after the other."""
    held, before, out = {}, {}, set()
    for day in sorted({t.date() for _, t, _ in uploads}):
        held |= {name: rows for name, t, rows in uploads if t.date() == day and rows is not None}
        invoices, revenue = collections.defaultdict(set), collections.Counter()
        for i, m, q, described in (x for rows in held.values() for x in rows):
            if q > 0 and described:
                invoices[m] |= {i} - {""}
                revenue[m] += q * Decimal("1.25")
        now = {m: (len(invoices[m]), revenue[m]) for m in (1, 2, 3)}
        for m, (n, total) in now.items():
            old = before.get(m, (0, 0))
            if (n, total) != old:
                out.add((day, 2022, m, n, float(total), n - old[0], float(total - old[1])))
        before = now
    return out


@pytest.mark.parametrize("seed", range(4))
def test_restatements_match_daily_figures(spark, seed):
    uploads = made_up_uploads(seed)
    rows = [(f"{name}.csv", t, as_csv(own).encode()) for name, t, own in uploads]
    files = spark.createDataFrame(rows + rows[:7], STAGED_FILES_SCHEMA)
    got = restatements.revenue_restatements(files, restatements.upload_sales(files)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == day_by_day(uploads)


def test_gaps_match_a_walk_over_the_numbers(spark):
    r = random.Random(1)
    texts = [f"{r.choice(['', 'C', 'a', ' 00'])}{n}" for n in [*r.sample(range(60), 40), *r.sample(range(32_700, 32_800), 50), 2**30, 2**30 + 1, 10**16 - 1]]
    rows = [(t, dt.datetime(2022, 1, r.randrange(1, 28)) if r.random() < 0.7 else None) for t in texts * 2]
    ignored = [(None, None), ("", None), ("CC5000", None), ("5000x", None), ("5000\n1", None), ("1" * 19, None)]
    times = collections.defaultdict(list)
    for text, t in rows:
        times[int(text.strip().lstrip("Ca"))] += [t] if t else []
    order = sorted(times)
    want = [(a + 1, b - 1, b - a - 1, max(times[a], default=None), min(times[b], default=None)) for a, b in zip(order, order[1:]) if b > a + 1]
    staged = spark.createDataFrame(rows + ignored, "invoice_no string, invoice_datetime timestamp_ntz")
    got = numbering.missing_numbers(numbering.invoice_numbers(staged)).orderBy("first_missing").collect()
    assert list(map(tuple, got)) == want
    assert numbering.missing_numbers(numbering.invoice_numbers(staged.limit(0))).count() == 0


def test_levels_cover_later_sales(spark, data_root):
    lines = RetailStar.from_folder(spark, f"{data_root}/sf0.1").lines.cache()
    sales = [r for r in lines.select("stock_code", "quantity", "invoice_datetime", "description").collect() if r.invoice_datetime and r.description is not None]
    end = max(r.invoice_datetime for r in sales).replace(hour=0, minute=0, second=0) + dt.timedelta(days=1)
    as_of, month = end - dt.timedelta(days=28), dt.timedelta(days=28)
    totals, later = collections.defaultdict(collections.Counter), collections.Counter()
    for r in sales:
        if r.invoice_datetime < as_of:
            totals[r.stock_code][(as_of - r.invoice_datetime - dt.timedelta(seconds=1)) // month] += r.quantity
        else:
            later[r.stock_code] += r.quantity
    got = {r.stock_code: r for r in stock.reorder_levels(lines, as_of).collect()}
    assert {c: (r.recent_units, r.reorder_level) for c, r in got.items()} == {c: (t[0], sorted(t[k] for k in range(24))[21]) for c, t in totals.items()}
    assert 0.8 <= sum(later[c] <= r.reorder_level for c, r in got.items()) / len(got) <= 0.98
    recent = {r.stock_code: r.recent_units for r in stock.reorder_levels(lines).collect()}
    assert recent == {c: later[c] for c in totals.keys() | later.keys()}
    assert stock.reorder_levels(lines.limit(0)).count() == 0
    lines.unpersist()
