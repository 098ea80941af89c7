"""Landed CSV files, read by path.

Files are plain or gzip-compressed, in the dialect that ``tillroll.sources.staged`` describes. Spark's text
reader splits them at CR, so a large plain file is read by several tasks. Only the first record of a file's first
part is a header; where a part begins is known from the scan alone, in the order in which a task reads its records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.staged import RAW_COLUMNS, EmptyStageError, parse_records, unless_malformed


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each record's number in its part of a file, from 1, and leaves out the headers."""
    last, place = None, 0
    for batch in filter(len, batches):
        path, start = batch["file_path"], np.asarray(batch["part_start"])
        new = np.append((path[0].as_py(), start[0]) != last, np.asarray(pc.not_equal(path[1:], path[:-1])) | (start[1:] != start[:-1]))
        row = np.arange(len(batch))
        number = row - np.maximum.accumulate(np.where(new, row, -place)) + (start > 0)
        last, place = (path[-1].as_py(), start[-1]), int(number[-1] + 1 - (start[-1] > 0))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, "record_number"]).filter(pa.array(number > 0))


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the folder's files, parsed, with its ``malformed`` flag.

    ``file_name`` leaves out .gz. ``part_start`` is the byte at which the part of the file starts that a task
    reads, and ``record_number`` counts in that part, after the header.
    """
    scan = spark.read.option("lineSep", "\r").text(folder)
    # The reader keeps the bytes as they are, whatever their encoding.
    lines = scan.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part_start"), F.col("value").cast("binary").alias("content"))
    records = lines.mapInArrow(_numbered, "file_path string, part_start long, content binary, record_number long")
    name = F.regexp_replace(F.url_decode(F.element_at(F.split("file_path", "/"), -1)), r"\.gz$", "")
    return parse_records(records.select(name.alias("file_name"), "file_path", "part_start", "record_number", F.decode("content", "ISO-8859-1").alias("record")))


def scan_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, positional read of all files in a folder; any malformed record fails the read."""
    return unless_malformed(landed_records(spark, folder)).select(*RAW_COLUMNS)


def count_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records per file that has any. Raises ``EmptyStageError`` when there are none at all."""
    counts = landed_records(spark, folder).groupBy("file_name").agg(F.count("*").alias("record_count"))
    if counts.isEmpty():
        raise EmptyStageError(f"the files in {folder} hold 0 records; check that records end with CR, not LF")
    return counts.orderBy("file_name")
