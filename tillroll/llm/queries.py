"""One query per corpus operator: it applies the operator to the whole table of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import alignment, fertility, jaccard, language, merges, mixing, packing, passages, personal, scoring, vectors
from tillroll.llm import toxicity as toxic
from tillroll.llm.store import saved


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifiers in every document, those of a fixed form and those learned from context."""
    return personal.find_personal_data(documents(spark, sf_dir))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's verdict by length, repetition and tokenizer fertility, with the measures."""
    return fertility.judged(documents(spark, sf_dir)).drop("text", "source", "n_chars")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, by shared word shingles."""
    return jaccard.similar_documents(documents(spark, sf_dir))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's links to near duplicates and its group."""
    return vectors.near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-probability under a word model and a subword attention model."""
    return scoring.scored(documents(spark, sf_dir))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels."""
    return toxic.toxicity(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes that occur more than once."""
    return passages.remove_repeats(documents(spark, sf_dir)).drop("kept")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled ones."""
    return language.identify_languages(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents to draw, with order and repetitions, for a flatter mix of sources."""
    return mixing.mixed(documents(spark, sf_dir)).select("doc_id", "source", "epoch", "position", "weight", "repeats")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, sf_dir))


def subword_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of byte-level subwords, with checksums of their ids and of what these spell."""
    rows = merges.decoded(merges.encoded(documents(spark, sf_dir)))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how firmly over all documents."""
    rows = alignment.aligned(documents(spark, sf_dir))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_counts(saved(rows.withColumn("groups_sha256", digest).drop("groups")))
