"""From raw documents to packed training sequences.

``run`` applies the stages in their order. Each one reads what its predecessor wrote, so a failed
job can start again at the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import fertility, jaccard, mixing, packing, personal
from tillroll.llm.store import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return fertility.judged(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a placeholder in place of each identifier."""
    return personal.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources, so that sources come closer to equal weights."""
    return mixing.mixed(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and gives each piece its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents in a source folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
