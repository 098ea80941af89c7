"""Table storage with atomic full refreshes and idempotent appends.

A table is a folder. A full refresh writes a complete new version into its own subfolder;
Spark's output committer writes ``_SUCCESS`` only when every task has committed, and
readers take the newest committed version. A failed or interrupted write therefore never
replaces readable contents, and a rerun after a stop leaves exactly one visible copy.
Append tables keep one committed subfolder per batch; a batch written again under the same
id replaces its own subfolder, so retries never double rows. A version can be laid out in parts, whole
numbers that a reader may choose from; the others' files then stay unread.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v-"
BATCH_PREFIX = "batch-"
APPENDS_SUFFIX = ".appends"
SUCCESS = "_SUCCESS"
PART = "_part_of_table"


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def _children(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str, prefix: str) -> list[str]:
        return [
            f"{path}/{c}"
            for c in self._children(path)
            if c.startswith(prefix) and self._exists(f"{path}/{c}/{SUCCESS}")
        ]

    # -- tables ------------------------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        versions = self._committed(self.location(name), VERSION_PREFIX)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None or bool(self._committed(self.location(name), BATCH_PREFIX))

    def read(self, name: str, part: int | None = None) -> DataFrame:
        """The newest committed version with the batches appended to it, or all batches of an append table.

        With ``part``, only that part of a version laid out in parts; batches appended since then are not laid out
        and are read in full.
        """
        version = self.current_version(name)
        if version is not None:
            appended = self._committed(version + APPENDS_SUFFIX, BATCH_PREFIX)
            laid_out = self.spark.read.parquet(version)
            if PART not in laid_out.columns:
                return self.spark.read.parquet(version, *appended)
            rows = (laid_out if part is None else laid_out.where(F.col(PART) == part)).drop(PART)
            return rows.unionByName(self.spark.read.parquet(*appended)) if appended else rows
        batches = self._committed(self.location(name), BATCH_PREFIX)
        if not batches:
            raise FileNotFoundError(f"table {name!r} has no committed data under {self.location(name)}")
        return self.spark.read.parquet(*batches)

    def files(self, name: str) -> DataFrame:
        """``part``, path, size in bytes and rows of each file of a version laid out in parts."""
        rows = self.spark.read.parquet(self.current_version(name))
        return rows.groupBy(F.col(PART).alias("part"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("rows"))

    def size(self, name: str) -> int:
        """Bytes of the current version and its batches."""
        version = self.current_version(name)
        paths = [version, *self._committed(version + APPENDS_SUFFIX, BATCH_PREFIX)]
        return sum(self._fs(p).getContentSummary(self._path(p)).getLength() for p in paths)

    def batches(self, name: str) -> list[str]:
        """Ids of the batches appended to the current version."""
        version = self.current_version(name)
        return [p.rsplit("/" + BATCH_PREFIX, 1)[1] for p in self._committed(version + APPENDS_SUFFIX, BATCH_PREFIX)]

    def replace(self, df: DataFrame, name: str, batches: Iterable[str] = (), part: Column | None = None) -> DataFrame:
        """Write ``df`` as a new complete version of ``name`` and return it read back.

        ``batches`` are ids whose rows ``df`` already holds. They are recorded, as empty batches,
        before the version can be seen. ``part`` gives each row's part, if the version is laid out in parts.
        """
        version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{version}"
        for batch_id in batches:
            self.spark.createDataFrame([], df.schema).write.parquet(f"{path}{APPENDS_SUFFIX}/{BATCH_PREFIX}{batch_id}")
        if part is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            df.withColumn(PART, part).write.mode("errorifexists").partitionBy(PART).parquet(path)
        return self.read(name)

    def ensure(self, name: str, schema: StructType) -> None:
        """Create ``name`` empty, with ``schema``, if it has no committed contents."""
        if not self.exists(name):
            self.replace(self.spark.createDataFrame([], schema), name)

    def append(self, df: DataFrame, name: str, batch_id: str | None = None) -> str:
        """Add ``df`` as one batch of an append table; the same ``batch_id`` replaces its batch."""
        batch = batch_id if batch_id is not None else f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{BATCH_PREFIX}{batch}"
        df.write.mode("overwrite").parquet(path)
        return path

    def append_to_version(self, df: DataFrame, name: str, batch_id: str) -> str:
        """Add ``df`` to the current version of ``name`` as batch ``batch_id`` (replacing that batch)."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version to append to")
        path = f"{version}{APPENDS_SUFFIX}/{BATCH_PREFIX}{batch_id}"
        df.write.mode("overwrite").parquet(path)
        return path

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Whether batch ``batch_id`` is committed to ``name`` (its current version, or the append table)."""
        version = self.current_version(name)
        base = f"{version}{APPENDS_SUFFIX}" if version is not None else self.location(name)
        return self._exists(f"{base}/{BATCH_PREFIX}{batch_id}/{SUCCESS}")

    def last_batch_before(self, name: str, batch_id: str) -> str | None:
        """Id of an append table's last batch that sorts before ``batch_id``; None without any."""
        earlier = [c for c in self._children(self.location(name)) if c.startswith(BATCH_PREFIX) and c < f"{BATCH_PREFIX}{batch_id}"]
        return next((c.removeprefix(BATCH_PREFIX) for c in reversed(earlier) if self._exists(f"{self.location(name)}/{c}/{SUCCESS}")), None)

    def earlier_batches(self, name: str, batch_id: str, since: str = "") -> DataFrame | None:
        """The batches of an append table whose ids sort before ``batch_id``, and not before ``since``; None without any."""
        earlier = [c for c in self._children(self.location(name)) if f"{BATCH_PREFIX}{since}" <= c < f"{BATCH_PREFIX}{batch_id}"]
        paths = [f"{self.location(name)}/{c}" for c in earlier if self._exists(f"{self.location(name)}/{c}/{SUCCESS}")]
        return self.spark.read.parquet(*paths) if paths else None

    def row_count(self, name: str) -> int:
        return self.read(name).count()


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder for tables written by the jobs.

    Taken from ``tillroll.warehouse.dir`` if set, else from the cluster's shared
    ``spark.checkpoint.dir``, else from Spark's own ``spark.sql.warehouse.dir``. With a
    ``source_dir``, each source folder gets its own subfolder, so tables built from
    different inputs never mix.
    """
    root = spark.conf.get("tillroll.warehouse.dir", None)
    if not root:
        root = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir")
        )
        root = f"{root.rstrip('/')}/tillroll_warehouse"
    if source_dir is not None:
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        root = f"{root.rstrip('/')}/{tag}"
    return root


def open_store(spark: SparkSession, source_dir: str | None = None, job: str | None = None) -> TableStore:
    """The tables of a source folder; a ``job`` has its own, so that jobs don't replace each other's."""
    root = warehouse_root(spark, source_dir)
    return TableStore(spark, f"{root}/{job}" if job else root)
