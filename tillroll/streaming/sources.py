"""Streaming reads of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import table_path


def stream_table(spark: SparkSession, source_dir: str, name: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """Read table ``<source_dir>/<name>.parquet`` as a stream of new files.

    The table may be one file or a folder of files; new files are picked up in arrival order,
    up to ``batch_bytes`` per micro-batch, so that many small files don't make as many batches.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def checkpoint_location(root: str, query_name: str) -> str:
    return f"{root.rstrip('/')}/_streams/{query_name}"
