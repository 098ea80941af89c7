"""Queries without DuckDB SQL: checked against brute force, exact counts or a round trip."""

import datetime as dt
import gzip
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.plans import audits
from tillroll.plans.star import RetailStar
from tillroll.sources.stage_sink import stage_invoice_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reports_are_close_and_exact_when_small(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    s = RetailStar.from_folder(spark, source)
    exact = {(r.year, r.month): (r.num_invoices, r.total_revenue) for r in s.report_year.collect()}
    approx = {(r.year, r.month): (r.num_invoices_approx, r.total_revenue)
              for r in audits.approx_invoices_by_month(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for k, (n, rev) in exact.items():
        a, arev = approx[k]
        assert a == n if n < 100 else abs(a - n) <= 0.05 * n
        assert arev == pytest.approx(rev, abs=1e-6)
    lines = s.lines.where(F.col("customer_id").isNotNull())
    truth = {r.country: r.n for r in lines.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.country: r.customers_approx for r in audits.approx_customers_by_country(spark, source).collect()}
    assert got.keys() == truth.keys()
    for c, n in truth.items():
        assert got[c] == n if n < 100 else abs(got[c] - n) <= 0.05 * n


def test_stage_files_round_trip(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.01"
    staged = spark.read.parquet(f"{source}/staged_files.parquet")
    first = {r.file_name: r for r in stage_invoice_files(staged, scratch_dir).collect()}
    again = {r.file_name: r for r in stage_invoice_files(staged, scratch_dir).collect()}
    assert first.keys() == again.keys()
    rows = pq.read_table(f"{source}/staged_files.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["file_name"] not in latest or r["staged_at"] > latest[r["file_name"]]["staged_at"]:
            latest[r["file_name"]] = r
    assert sorted(os.listdir(scratch_dir)) == sorted(f"{n}.gz" for n in latest)
    for name, r in latest.items():
        with open(f"{scratch_dir}/{name}.gz", "rb") as fh:
            assert gzip.decompress(fh.read()) == r["content"]
        assert first[name].source_bytes == len(r["content"]) and first[name].staged_bytes > 0
