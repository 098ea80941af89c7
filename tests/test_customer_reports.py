"""Reports over few hand-written lines, and parameters in a session zone that differs from Python's."""

import datetime as dt

from tillroll.operators import approx, customers, reports


def test_customers_and_cancellations(spark):
    at = dt.datetime(2021, 7, 1, 12)
    columns = "invoice_no string, description string, quantity long, unit_price double, invoice_datetime timestamp_ntz, customer_id long, line_total double"
    lines = spark.createDataFrame([("1", "a", 2, 1.0, at, 7, 2.0), ("1", "b", 1, 3.0, at, 7, 3.0), (None, "b", 1, 5.0, at, 8, 5.0), ("2", None, 1, 9.0, at, 8, 9.0), ("3", "a", 1, 1.0, at, None, 1.0)], columns)
    staged = spark.createDataFrame([("C4", None, -2, 1.5, at, 7, None), ("C5", "a", -1, None, dt.datetime(2021, 8, 1), 7, None)], columns)
    assert [tuple(r) for r in reports.revenue_by_customer(lines).collect()] == [(1, 7, 2, 1, 5.0), (1, 8, 1, 0, 5.0)]
    assert [tuple(r) for r in reports.cancellation_rate_by_month(lines, staged).collect()] == [(2021, 7, 4, 11.0, 1, 3.0, 0.25, 3.0 / 11), (2021, 8, 0, 0.0, 1, 0.0, None, None)]


def test_sketches_are_exact_for_small_groups(spark):
    df = spark.range(30_099).selectExpr("if(id < 99, 'small', 'large') as g", "id as v")
    got = {r.g: r.n for r in approx.approx_distinct_by(df.union(df), ["g"], "v", "n").collect()}
    assert got["small"] == 99 and abs(got["large"] - 30_000) < 1500


LINES = "invoice_no string, description string, invoice_datetime timestamp_ntz, customer_id long, line_total double"


def test_retention_by_cohort(spark):
    jan, mar, feb = dt.datetime(2020, 12, 31, 23), dt.datetime(2021, 2, 1), dt.datetime(2021, 1, 5)
    rows = [("1", "a", jan, 1, 2.0), ("1", "a", jan, 1, 2.0), ("2", "a", jan, 2, 1.0), ("3", "a", mar, 1, 5.0), ("4", "a", feb, 3, 1.0), ("5", None, jan, 3, 9.0), ("6", "a", None, 3, 9.0), ("7", "a", jan, None, 9.0)]
    got = [tuple(r) for r in customers.retention_by_cohort(spark.createDataFrame(rows, LINES)).collect()]
    assert got == [(2020, 12, 0, 2, 2, 1.0, 5.0), (2020, 12, 2, 2, 1, 0.5, 5.0), (2021, 1, 0, 1, 1, 1.0, 1.0)]
    assert customers.retention_by_cohort(spark.createDataFrame([], LINES)).count() == 0


def test_scores_match_counting_by_hand(spark):
    rows = [(str(k % (1 + c % 4)), "a", dt.datetime(2021, 1, 1 + c * 7 % 20), c, float(c % 6)) for c in range(120) for k in range(3)]
    got = customers.rfm_scores(customers.activity(spark.createDataFrame(rows, LINES))).collect()
    assert len(got) == 120
    for r in got:
        worse = [sum(o.recency_days > r.recency_days for o in got), sum(o.invoices < r.invoices for o in got), sum(o.revenue < r.revenue for o in got)]
        assert [r.recency_score, r.frequency_score, r.monetary_score] == [1 + 5 * w // 120 for w in worse]
    assert customers.rfm_scores(customers.activity(spark.createDataFrame([], LINES))).count() == 0
