"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Without one, a new local folder if Spark runs in one process; other sessions must name one."""
    conf = spark.sparkContext.getConf()
    if conf.contains("spark.checkpoint.dir"):
        return conf.get("spark.checkpoint.dir")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return tempfile.mkdtemp(prefix="corpus-")


def saved(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """The same rows, read back from a Parquet table, so that later steps neither repeat the work nor depend on executors that may be lost."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
