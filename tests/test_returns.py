"""Returns against a plain stack of units."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators.returns import matched_returns, net_revenue_by_sale_month
from tillroll.plans import star

SCHEMA = "customer_id long, stock_code string, unit_price double, invoice_datetime timestamp_ntz, quantity long"


def test_matches_a_stack_of_units(spark):
    r = random.Random(5)
    rows = [(r.choice([1, 2, None]), r.choice("ab"), r.choice([1.5, 2.0]), r.choice([None, *[dt.datetime(2021, m, 1) for m in range(1, 13)]]), r.choice([-4, -2, -1, 1, 2, 3])) for _ in range(400)]
    want, stacks = {}, {}
    for c, code, price, at, n in sorted(rows, key=lambda x: (x[3] or dt.datetime.min, x[4] < 0)):
        stack = stacks.setdefault((c, code, price), []) if c and at else []
        if n > 0:
            stack += [at] * n
        for _ in range(-n):
            key = (stack.pop() if stack else None, price)
            want[key] = want.get(key, 0) + 1
    moves = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = matched_returns(moves.where("quantity > 0"), moves.where("quantity < 0")).groupBy("invoice_datetime", "unit_price").agg(F.sum("units")).collect()
    assert {(a, b): n for a, b, n in got} == want


def test_gross_revenue_is_that_of_the_month_report(spark, data_root):
    for folder in ("sf0.001", "odd"):
        s = star.RetailStar.from_folder(spark, f"{data_root}/{folder}")
        net = net_revenue_by_sale_month(s.lines, s.staged).collect()
        gross = {(r.year, r.month): r.gross_revenue for r in net if r.year}
        assert gross == {(r.year, r.month): r.total_revenue for r in s.report_year.collect()}
        returned = s.staged.where("quantity < 0 and unit_price > 0").agg(F.sum(-F.col("quantity"))).first()[0]
        assert sum(r.returned_units for r in net) == (returned or 0)
