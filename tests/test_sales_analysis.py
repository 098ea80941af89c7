"""Baskets, periods, articles and suspicious lines against plain Python on hand-written or given lines."""

import collections
import datetime as dt
import itertools
import re

import pytest
from pyspark.sql import functions as F

from tillroll.operators import articles, baskets, cube, periods, suspects
from tillroll.plans.star import RetailStar
from tillroll.sources.store import TableStore

LINES = "invoice_no string, stock_code string, description string, quantity long, invoice_datetime timestamp_ntz, unit_price double, customer_id long, country string, line_total double"


def line(invoice="1", code="A", text="MUG", quantity=1, at=dt.datetime(2021, 1, 5), price=1.0, customer=7):
    return (invoice, code, text, quantity, at, price, customer, "France", quantity * price)


def test_pairs_at_the_bound_are_kept(spark):
    held = {"1": "AB", "2": "AB", "3": "ABC", "4": "C", "5": "AC", "6": "D", "7": "D", "8": "D", "9": "D", "10": "D"}
    rows = [line(i, c) for i, codes in held.items() for c in codes] * 2 + [line(None, "A"), line(None, "D")]
    lines = spark.createDataFrame(rows, LINES)
    got = {r[:3] for r in map(tuple, baskets.products_bought_together(lines, 20).collect())}
    assert got == {("A", "B", 3), ("A", "C", 2)}
    assert {r[:2] for r in map(tuple, baskets.products_bought_together(lines, 20.1).collect())} == {("A", "B")}
    assert baskets.products_bought_together(lines.limit(0)).count() == 0


def test_suspicious_lines_compare_printed_prices(spark):
    day = [dt.datetime(2021, 1, d) for d in range(1, 8)]
    rows = [line(at=day[0], price=0.1), line(at=day[0], price=0.2), line(at=day[1], price=0.3), line(at=day[2], price=0.14), line(at=day[3], price=0.21), line(at=day[4], price=0.22, quantity=51), line(at=day[5], price=0.22, quantity=50)]
    got = suspects.suspicious_sale_lines(spark.createDataFrame(rows, LINES)).collect()
    # 0.3 is exactly half above 0.2, the higher price of the day before, and 0.21 half above 0.14.
    assert sorted((r.unit_price, r.previous_price, r.quantity, r.price_suspect, r.quantity_suspect) for r in got) == [(0.14, 0.3, 1, True, False), (0.22, 0.21, 51, False, True)]


def test_previous_price_is_found_across_months(spark):
    times = [dt.datetime(2020, 12, 31, 23, 59), dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1, 0, 1), dt.datetime(2021, 4, 30), dt.datetime(2021, 4, 30), dt.datetime(2021, 5, 1), dt.datetime(2022, 5, 1)]
    rows = [line(str(i), code, at=t, price=float(1 + (7 * i + ord(code or "?")) % 5), quantity=1 + 60 * (i == 3)) for code in ("A", "B", "", None) for i, t in enumerate(times)]
    rows += [rows[2], rows[3], line("undated", at=None, price=99.0), line("no text", text=None, price=99.0)]
    sales = [r for r in rows if r[1] is not None and r[2] is not None and r[4] is not None]
    expected = []
    for r in sales:
        same = [x for x in sales if x[1] == r[1]]
        before = max(((x[4], x[5]) for x in same if x[4] < r[4]), default=(None, None))[1]
        usual = sorted(x[3] for x in same)[(len(same) - 1) // 2]
        suspect = before is not None and abs(r[5] - before) > before / 2, r[3] > 50 * usual
        if any(suspect):
            expected.append((r[0], r[1], r[4], r[3], r[5], before, usual, *suspect))
    got = suspects.suspicious_sale_lines(spark.createDataFrame(rows, LINES)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(expected)
    assert suspects.suspicious_sale_lines(spark.createDataFrame([], LINES)).count() == 0


def test_suspicious_lines_are_shuffled_once(spark, capsys):
    suspects.suspicious_sale_lines(spark.createDataFrame([line()], LINES)).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("invoice_no" in columns for columns in shuffled) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_are_close_to_exact_counts(spark, data_root, scratch_dir, folder):
    lines = RetailStar.from_folder(spark, f"{data_root}/{folder}").lines
    store = TableStore(spark, scratch_dir)
    stored = store.replace(periods.monthly_summaries(lines), "monthly_summaries")
    got = {(r.from_month, r.to_month): r for r in periods.active_by_period(stored).collect()}
    sales = lines.where("invoice_datetime is not null and description is not null").select(F.to_date(F.trunc("invoice_datetime", "month")).alias("m"), "customer_id", "invoice_no").distinct().collect()
    by_month = collections.defaultdict(lambda: (set(), set()))
    for r in sales:
        by_month[r.m][0].add(r.customer_id)
        by_month[r.m][1].add(r.invoice_no)
    months = sorted(by_month)
    assert set(got) == {(a, b) for a, b in itertools.product(months, months) if a <= b}
    for (a, b), r in got.items():
        for k, count in enumerate((r.customers, r.invoices)):
            exact = len(set().union(*(by_month[m][k] for m in months if a <= m <= b)) - {None})
            assert abs(count - exact) <= max(2, 0.08 * exact)


def alike(a, b):
    if a == b:
        return a != ""
    if min(len(a), len(b)) < 10 or [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"] or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    k = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return short[k + (len(a) == len(b)) :] == long[k + 1 :]


def articles_of(rows):
    """Every pair of codes compared, then joined through chains."""
    texts = collections.defaultdict(set)
    for r in rows:
        texts[r.stock_code].add(" ".join(r.description.upper().split()))
    root = {c: c for c in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if root[a] != root[b] and any(alike(x, y) for x in texts[a] for y in texts[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    units, codes = collections.Counter(), collections.Counter(root.values())
    for r in rows:
        units[root[r.stock_code]] += r.quantity
    return {(1 + sum(n > m for n in units.values()), a, codes[a], m) for a, m in units.items()}


def test_articles_match_all_pairs(spark, data_root, scratch_dir):
    texts = {"Z": "RED GARDEN LANTERN", "B": " red  garden lanterm ", "C": "RED GARDEN LANTERMS", "D": "SET OF 3 TINS BLUE", "E": "SET OF 4 TINS BLUE", "F": "SHORT", "G": "SHORE", "H": "short", "I": "", "J": " ", "K": "SET OF 3 TIN BLUE", "L": "ED GARDEN LANTERN"}
    made_up = [line(code=c, text=t, quantity=i % 4 + 1) for i, (c, t) in enumerate(texts.items())]
    given = RetailStar.from_folder(spark, f"{data_root}/odd").lines
    for k, lines in enumerate((spark.createDataFrame(made_up, LINES), given)):
        got = {tuple(r)[:4] for r in articles.best_sellers_by_article(lines, TableStore(spark, f"{scratch_dir}/{k}")).collect()}
        assert got == articles_of(lines.where("invoice_datetime is not null and description is not null").collect())


def made_up_lines(spark):
    """Sixty sale lines made up for the test, each with its own long description; some without an invoice number."""
    texts = [f"{chr(65 + i % 26) * 9} {chr(65 + i // 26) * 9}" for i in range(60)]
    return spark.createDataFrame([line(str(i // 3) if i % 7 else None, f"P{i}", text, i + 1) for i, text in enumerate(texts)], LINES)


def test_texts_are_compared_by_several_tasks(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert articles.best_sellers_by_article(made_up_lines(spark), store).agg(F.sum("units")).first()[0] == 60 * 61 // 2
    assert len(store.read("shorter_texts").inputFiles()) > 1


def test_cube_takes_more_tasks_for_more_lines(spark):
    country = spark.createDataFrame([("FRANCE", "FR")], "country_name string, iso string")
    made = cube.sales_cube(made_up_lines(spark), country, 20 * cube.TASK_LINES)
    total = made.where("country is null and year is null and stock_code is null").first()
    assert (total.lines, total.num_invoices, total.units) == (60, 20, 60 * 61 // 2)
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_meet") == 1 and ", 20), REPARTITION_BY_NUM" in plan
