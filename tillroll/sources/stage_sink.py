"""Landing uploads as files in a stage folder, gzip-compressed or as they are.

Spark's file writers name their own part files, so each task writes its uploads itself
through Arrow's file-system layer (local disks, HDFS and object stores alike). A file is
written under a temporary name and moved over the final name, so a reader never sees a half
written file and a rerun leaves exactly one copy.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.staged import latest_uploads

STAGED_SCHEMA = "file_name string, source_bytes bigint, staged_bytes bigint"


def _writer(folder: str, compress: bool):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            out = []
            for name, content in zip(batch["file_name"], batch["content"]):
                data = bytes(content)
                packed = gzip.compress(data, mtime=0) if compress else data
                final = f"{base}/{name}.gz" if compress else f"{base}/{name}"
                temp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp, compression=None) as stream:
                    stream.write(packed)
                filesystem.move(temp, final)
                staged = filesystem.get_file_info(final).size
                out.append((name, len(data), staged))
            yield pd.DataFrame(out, columns=["file_name", "source_bytes", "staged_bytes"])

    return write


def stage_invoice_files(
    staged_files: DataFrame, folder: str, file_names: Iterable[str] | None = None, compress: bool = True
) -> DataFrame:
    """Write each chosen latest upload as ``<folder>/<file_name>.gz``, or without .gz uncompressed, and report sizes.

    ``folder`` is a URI or absolute path. The decompressed bytes equal the upload exactly.
    Runs when the returned DataFrame is evaluated; uploads are spread over tasks by name.
    """
    uploads = latest_uploads(staged_files, file_names).select("file_name", "content")
    return uploads.mapInPandas(_writer(folder, compress), STAGED_SCHEMA).select(
        "file_name", F.col("source_bytes").cast("bigint"), F.col("staged_bytes").cast("bigint")
    )
