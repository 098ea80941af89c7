"""The hand-sized invoice fixture: every cleaning and modelling rule on 14 rows.

All rows are invented for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.plans.star import RetailStar
from tillroll.sources.tables import COUNTRY_SCHEMA, RAW_INVOICES_SCHEMA

RAW = [
    ("1001", "A1", "RED MUG", 6, "12/1/10 8:26", 2.5, 11.0, "United Kingdom"),
    ("1001", "B2", 'CAFÉ TIN, 7"', 2, "12/1/10 8:26", 4.0, 11.0, "United Kingdom"),
    ("1001", "A1", "RED MUG", 6, "12/1/10 8:26", 2.5, 11.0, "United Kingdom"),
    ("1002", "A1", "RED MUG", 10, "12/5/2010 14:05", 2.0, 12.0, "France"),
    ("1003", "B2", 'CAFÉ TIN, 7"', 3, "2011-01-08 09:00:30", 4.0, None, "France"),
    ("1004", "A1", "RED MUG", 1, "1/10/11 10:00", 2.5, 12.0, "EIRE"),
    ("C1005", "A1", "RED MUG", -2, "1/11/11 11:00", 2.5, 11.0, "United Kingdom"),
    ("1006", "C3", "FREE BAG", 5, "1/12/11 12:00", 0.0, 13.0, "Germany"),
    ("1007", None, "NO CODE", 1, "1/12/11 12:00", 1.0, 13.0, "Germany"),
    ("1008", "D4", None, 4, "1/13/11 13:00", 1.5, 14.0, "Germany"),
    ("1009", "E5", "BLUE PEN", 7, "n/a", 1.0, 15.0, "France"),
    ("C1010", "A1", "RED MUG", 2, "3/27/11 1:30", 2.5, 11.0, "United Kingdom"),
    ("1011", "B2", 'CAFÉ TIN, 7"', 1, "12/31/99 23:59", 4.0, 16.0, None),
    ("1012", "A1", "RED MUG", 3, "12/5/10 14:05", 2.0, 12.0, "FRANCE"),
]
COUNTRY = [
    (1, "GB", "UNITED KINGDOM", "United Kingdom", "GBR", 826, 44),
    (2, "FR", "FRANCE", "France", "FRA", 250, 33),
    (3, "DE", "GERMANY", "Germany", "DEU", 276, 49),
]


@pytest.fixture(scope="module")
def fixture_star(spark):
    raw = spark.createDataFrame(RAW, RAW_INVOICES_SCHEMA)
    country = spark.createDataFrame(COUNTRY, COUNTRY_SCHEMA)
    return RetailStar(raw, country)


def test_stage_sizes(fixture_star):
    s = fixture_star
    assert s.staged.count() == 14
    assert s.staged.where(F.col("invoice_datetime").isNull()).count() == 1
    assert s.lines.count() == 11
    assert s.lines.agg(F.sum("line_total")).first()[0] == pytest.approx(100.5)
    assert s.dim_datetime.count() == 9
    assert s.dim_product.count() == 5
    assert s.dim_customer.count() == 8
    assert s.fact.count() == 9
    assert s.fact.where("customer_key = '-1'").count() == 2
    assert s.fact.agg(F.sum("total")).first()[0] == pytest.approx(87.5)


def test_dates_ignore_session_zone(fixture_star):
    stamps = {r[0] for r in fixture_star.staged.select("invoice_datetime").collect()}
    assert dt.datetime(2011, 3, 27, 1, 30) in stamps
    assert dt.datetime(1999, 12, 31, 23, 59) in stamps
    assert dt.datetime(2011, 1, 8, 9, 0, 30) in stamps
    weekdays = {r.datetime_id.date(): r.weekday for r in fixture_star.dim_datetime.collect()}
    assert weekdays[dt.date(2010, 12, 5)] == 0
    assert weekdays[dt.date(2011, 1, 8)] == 6


def test_report_customer_invoices(fixture_star):
    rows = [tuple(r) for r in fixture_star.report_customer.collect()]
    assert rows == [
        ("United Kingdom", "GB", 4, 43.0),
        ("France", "FR", 1, 20.0),
        ("UNKNOWN", None, 2, 16.0),
        ("FRANCE", "FR", 1, 6.0),
        ("EIRE", None, 1, 2.5),
    ]


def test_report_product_invoices(fixture_star):
    rows = [(r.stock_code, r.description, r.total_quantity_sold) for r in fixture_star.report_product.collect()]
    assert rows == [("A1", "RED MUG", 15), ("A1", "RED MUG", 13), ("B2", 'CAFÉ TIN, 7"', 6)]


def test_report_year_invoices(fixture_star):
    rows = [tuple(r) for r in fixture_star.report_year.collect()]
    assert rows == [(1999, 12, 1, 4.0), (2010, 12, 3, 64.0), (2011, 1, 2, 14.5), (2011, 3, 1, 5.0)]


def test_fact_by_join_equals_fact_by_keys(fixture_star):
    from tillroll.operators.star import attach_dimension_keys

    s = fixture_star
    joined = attach_dimension_keys(s.lines, s.dim_customer, s.dim_product, s.dim_datetime)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, s.fact.collect()), key=str)


def test_case_clash_in_lookup_repeats_members_and_lines(spark):
    raw = spark.createDataFrame(RAW, RAW_INVOICES_SCHEMA)
    clashing = COUNTRY + [(4, "FX", "France", "France", "FXX", 249, 33)]
    s = RetailStar(raw, spark.createDataFrame(clashing, COUNTRY_SCHEMA))
    from tillroll.operators.star import attach_dimension_keys

    keys = s.dim_customer.groupBy("customer_key").count().where("count > 1").count()
    assert keys == 3  # customers 12 (France, FRANCE) and 15 (France)
    joined = attach_dimension_keys(s.lines, s.dim_customer, s.dim_product, s.dim_datetime)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, s.fact.collect()), key=str)
    assert s.fact.count() == 11


def test_top_products_ranks(fixture_star):
    top = reports.top_products(fixture_star.report_product, 2).collect()
    assert [(r.rank, r.total_quantity_sold) for r in top] == [(1, 15), (2, 13)]
