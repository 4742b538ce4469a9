"""Preparing a text corpus for training: each stage takes what the one before it kept.

Documents without a language go, then exact copies, near copies and documents
that contain benchmark items; what is left is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.llm.codec import encode_documents
from playpulse.llm.decontamination import drop_contaminated
from playpulse.llm.exact_dedup import drop_exact_copies
from playpulse.llm.language import identify_languages
from playpulse.llm.pieces import PieceVocabulary, default_model_path
from playpulse.llm.simhash import drop_near_duplicates
from playpulse.sources.publish import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of each document and drop those whose language can't be told."""
    return identify_languages(docs)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with nearly the same wording."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, PieceVocabulary.load(default_model_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_each_text),
    ("near deduplication", keep_one_of_near_copies),
    ("benchmark decontamination", keep_clear_of_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written out and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
