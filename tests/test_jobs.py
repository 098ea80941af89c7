"""Jobs that write tables: full-refresh loads, star builds, incremental merges and streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll.operators.reports import REPORT_ORDER
from tillroll.plans import  star
from tillroll.plans.star import RetailStar
from tillroll.sources.staged import EmptyStageError
from tillroll.sources.store import TableStore, open_store
from tillroll.sources.tables import STAGED_FILES_SCHEMA
from tillroll.streaming import ingest as stream_ingest
from tillroll.streaming import revenue as stream_revenue

# Made-up uploads for the test.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r"
ONE = HEADER + "1,A,MUG,2,1/1/21 8:00,1.5,12,France\r1,A,MUG,2,1/1/21 8:00,1.5,12,France\r"
TWO = HEADER + "2,B,TIN,1,1/2/21 9:00,4.0,,Spain\r"
BROKEN = HEADER + "3,C,PEN,oops,1/3/21 9:00,1.0,13,Spain\r"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_equal_batch_and_survive_restart(spark, data_root, scratch_dir):
    spark.conf.set("tillroll.warehouse.dir", scratch_dir)
    try:
        source = f"{data_root}/sf0.001"
        s = RetailStar.from_folder(spark, source)
        first = rows(stream_revenue.stream_revenue_by_month(spark, source))
        assert first == rows(s.report_year)
        assert rows(stream_revenue.stream_revenue_by_month(spark, source)) == first

        ingested = stream_ingest.stream_ingest_invoice_files(spark, source)
        staged = spark.read.parquet(f"{source}/staged_files.parquet")
        from tillroll.sources.staged import parse_records, split_records, latest_uploads

        parsed = parse_records(split_records(latest_uploads(staged)))
        bad_files = [r[0] for r in parsed.where("malformed").select("file_name").distinct().collect()]
        good = parsed.where(~F.col("file_name").isin(bad_files)).select(*stream_ingest.RESULT_COLUMNS)
        assert rows(ingested) == rows(good)
        assert rows(stream_ingest.stream_ingest_invoice_files(spark, source)) == rows(good)
    finally:
        spark.conf.unset("tillroll.warehouse.dir")


def test_small_files_share_a_micro_batch(spark, data_root, scratch_dir):
    spark.conf.set("tillroll.warehouse.dir", scratch_dir)
    try:
        source = f"{scratch_dir}/source"
        raw = spark.read.parquet(f"{data_root}/sf0.001/raw_invoices.parquet")
        raw.repartition(6).write.parquet(f"{source}/raw_invoices.parquet")
        got = rows(stream_revenue.stream_revenue_by_month(spark, source))
        assert got == rows(RetailStar(raw, spark.read.parquet(f"{data_root}/sf0.001/country.parquet")).report_year)
        assert open_store(spark, source).read(stream_revenue.INVOICE_TOTALS).select("batch").distinct().count() == 1

        uploads = [(f"{i}.csv", dt.datetime(2024, 1, 1), ONE.encode()) for i in range(4)]
        spark.createDataFrame(uploads, STAGED_FILES_SCHEMA).repartition(4, "file_name").write.parquet(f"{source}/staged_files.parquet")
        assert stream_ingest.stream_ingest_invoice_files(spark, source).count() == 8
        assert open_store(spark, source).earlier_batches(stream_ingest.UPLOADS, f"{1:012d}").count() == 4  # all in the first batch
    finally:
        spark.conf.unset("tillroll.warehouse.dir")


def test_uploads_listed_again_count_once(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1)
    store = TableStore(spark, scratch_dir)
    batches = [
        [("one.csv", t, ONE.encode()), ("bad.csv", t, BROKEN.encode())],
        [("one.csv", t, ONE.encode()), ("bad.csv", t, BROKEN.encode()), ("two.csv", t, TWO.encode())],
        [("two.csv", t + dt.timedelta(days=1), ONE.encode())],
    ]
    for i in (0, 1, 1, 2):  # the second batch is repeated, as after a stop
        stream_ingest.ingest_batch(store, spark.createDataFrame(batches[i], STAGED_FILES_SCHEMA), i)
    got = sorted((r.file_name, r.record_number, r.InvoiceNo) for r in stream_ingest.current_records(store).collect())
    assert got == [("one.csv", 1, "1"), ("one.csv", 2, "1"), ("two.csv", 1, "1"), ("two.csv", 2, "1")]
    assert store.read(stream_ingest.QUARANTINE).count() == 1


def test_a_batch_opens_no_more_files_the_longer_the_stream_runs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stream_ingest, "BATCHES_PER_SUMMARY", 2)
    t = dt.datetime(2024, 1, 1)
    store = TableStore(spark, scratch_dir)
    opened = {}
    for i in (0, 1, 2, 2, 3, 4, 5, 5, 6, 7):  # some batches are repeated, as after a stop
        again = [("0.csv", t, ONE.encode()), ("bad0.csv", t, BROKEN.encode()), ("1.csv", t, TWO.encode()), (None, t, BROKEN.encode())]
        new = [(f"{i}.csv", t, (ONE if i == 0 else TWO).encode()), (f"bad{i}.csv", t, BROKEN.encode())]
        stream_ingest.ingest_batch(store, spark.createDataFrame(new + again, STAGED_FILES_SCHEMA), i)
        opened[i + 1] = len(stream_ingest.recorded_before(store, i + 1).inputFiles())
    assert max(opened) == 8 and max(opened.values()) < 8  # every batch writes two files at least
    got = sorted((r.file_name, r.record_number) for r in stream_ingest.current_records(store).collect())
    assert got == sorted([("0.csv", 1), ("0.csv", 2), *((f"{i}.csv", 1) for i in range(1, 8))])
    bad = sorted(str(r.file_name) for r in store.read(stream_ingest.QUARANTINE).collect())
    assert bad == sorted([*(f"bad{i}.csv" for i in range(8)), *["None"] * 8])  # uploads without a name can't be told apart


def test_models_and_reports_are_stored(spark, data_root, scratch_dir):
    spark.conf.set("tillroll.warehouse.dir", scratch_dir)
    try:
        source = f"{data_root}/sf0.001"
        for name in star.STAR_TABLES + star.REPORT_TABLES:
            got = getattr(star, name)(spark, source)
            assert got.count() > 0 and rows(open_store(spark, source).read(name)) == rows(got)
        for name, keys in REPORT_ORDER.items():
            got = getattr(star, name)(spark, source).toPandas()
            columns = [k.lstrip("-") for k in keys]
            assert got[columns].equals(got.sort_values(columns, ascending=[not k.startswith("-") for k in keys], ignore_index=True, na_position="first")[columns])
    finally:
        spark.conf.unset("tillroll.warehouse.dir")


def test_products_and_customers_leave_dates_unread(spark, data_root):
    s = RetailStar.from_folder(spark, f"{data_root}/sf0.001")
    for df in (s.dim_product, s.dim_customer):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "StockCode" in plan and "InvoiceDate" not in plan
