"""Incremental ingest of staged uploads.

Uploads are read as a stream. Each micro-batch parses its uploads; an upload with a
malformed record is quarantined (its first bad record is kept) and adds no rows, while a
good upload supersedes every earlier upload of its name. State lives in three append
tables written once per batch id: the records of good uploads, the index of good uploads
and the quarantine. Re-running a batch replaces its own folders, and the stream's
checkpoint records progress, so a restart neither loses nor doubles a record. The result
table (the records of the latest good upload per name) is written from the log once the stream
has caught up. An upload that an earlier batch recorded is skipped when it is listed again;
so that a batch doesn't open the files of all earlier ones for that, every few batches store
the names and times of the uploads recorded so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.numbering import invoice_numbers, missing_numbers
from tillroll.operators.staging import stage_invoices
from tillroll.plans.star import RetailStar, write_reports, write_star
from tillroll.sources.staged import RAW_COLUMNS, parse_records, split_records
from tillroll.sources.store import TableStore, open_store
from tillroll.sources.tables import scan_table
from tillroll.streaming.sources import checkpoint_location, stream_table

RECORDS = "stream_ingest_records"
UPLOADS = "stream_ingest_uploads"
QUARANTINE = "stream_ingest_quarantine"
RECORDED = "stream_ingest_recorded"
RESULT = "stream_ingested_invoices"
RESULT_COLUMNS = ["file_name", "record_number", *RAW_COLUMNS]
BATCHES_PER_SUMMARY = 16


def current_records(store: TableStore) -> DataFrame:
    """Records of the latest good upload of each file name."""
    uploads = store.read(UPLOADS)
    latest = uploads.groupBy("file_name").agg(F.max("staged_at").alias("staged_at"))
    return store.read(RECORDS).join(latest, ["file_name", "staged_at"], "left_semi").select(*RESULT_COLUMNS)


def recorded_before(store: TableStore, batch_id: int) -> DataFrame | None:
    """Name and time of the uploads that earlier batches recorded, good or bad; None without any.

    They come from the last summary and the batches since then. Every ``BATCHES_PER_SUMMARY`` batches a new one is stored.
    """
    tag = f"{batch_id:012d}"
    summary = store.last_batch_before(RECORDED, tag)
    since = summary or ""
    tables = [store.earlier_batches(name, tag, since) for name in (UPLOADS, QUARANTINE)]
    if summary is not None:
        tables.append(store.earlier_batches(RECORDED, tag, since))
    names = [t.select("file_name", "staged_at") for t in tables if t is not None]
    if not names:
        return None
    recorded = reduce(DataFrame.union, names)
    if batch_id % BATCHES_PER_SUMMARY == 0:
        return store.spark.read.parquet(store.append(recorded.distinct(), RECORDED, tag))
    return recorded


def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of upload rows to the ingest tables."""
    tag = f"{batch_id:012d}"
    uploads = batch.dropDuplicates(["file_name", "staged_at"])
    if (recorded := recorded_before(store, batch_id)) is not None:
        uploads = uploads.join(recorded, ["file_name", "staged_at"], "left_anti")
    # The parsed records feed the quarantine, the log and the index; keep them for the
    # batch's duration instead of parsing the uploads once per output.
    parsed = parse_records(split_records(uploads)).persist()
    bad = parsed.where("malformed").groupBy("file_name", "staged_at").agg(
        F.min(F.struct("record_number", "record")).alias("first_bad")
    )
    good = uploads.select("file_name", "staged_at").join(bad, ["file_name", "staged_at"], "left_anti")
    latest_good = good.groupBy("file_name").agg(F.max("staged_at").alias("staged_at"))
    try:
        store.append(
            bad.select("file_name", "staged_at", "first_bad.record_number", F.col("first_bad.record").alias("record")),
            QUARANTINE,
            tag,
        )
        store.append(
            parsed.join(latest_good, ["file_name", "staged_at"], "left_semi").select(
                "file_name", "staged_at", "record_number", *RAW_COLUMNS
            ),
            RECORDS,
            tag,
        )
        store.append(latest_good, UPLOADS, tag)
    finally:
        parsed.unpersist()


def stream_ingest_invoice_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the staged uploads as a stream until caught up, and return the result table."""
    store = open_store(spark, source_dir)
    uploads = stream_table(spark, source_dir, "staged_files")
    query = (
        uploads.writeStream.foreachBatch(lambda df, i: ingest_batch(store, df, i))
        .option("checkpointLocation", checkpoint_location(store.root, "stream_ingest_invoice_files"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.replace(current_records(store), RESULT)


def update_reports_from_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in new uploads, then rebuild the star and reports from the records that remain; returns revenue by month."""
    records = stream_ingest_invoice_files(spark, source_dir).select(*RAW_COLUMNS)
    store = open_store(spark, source_dir, "uploads")
    write_star(store, RetailStar(records, scan_table(spark, source_dir, "country")))
    write_reports(store)
    return store.read("report_year_invoices").orderBy("year", "month")


def missing_invoice_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in new uploads, then list the runs of invoice numbers that none of their records carries."""
    numbers = invoice_numbers(stage_invoices(stream_ingest_invoice_files(spark, source_dir)))
    return missing_numbers(open_store(spark, source_dir, "uploads").replace(numbers, "invoice_numbers")).orderBy("first_missing")
