"""Runnable jobs over a folder of corpus tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import (
    codec,
    decontamination,
    exact_dedup,
    language,
    licenses,
    mixing,
    personal_data,
    repeated_spans,
    simhash,
    source_audit,
    token_counts,
    toxicity,
    vector_codes,
)
from playpulse.llm.pieces import PieceVocabulary, default_model_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _share(parts: int):
    """A fixed part of the documents, from 0, by doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), PieceVocabulary.load(default_model_path()))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly the same wording."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    found = language.predict(docs, language.train(docs, _share(4) != 2))
    return found.select("doc_id", (_share(4) == 2).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    found = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _share(5) != 0)
    return found.select("doc_id", (_share(5) == 0).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text; the latest of each is kept."""
    return exact_dedup.exact_copies(_table(spark, tables_dir, "documents"), keep="largest")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return repeated_spans.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return codec.encode_documents(_table(spark, tables_dir, "documents"), PieceVocabulary.load(default_model_path()))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings and what they lose."""
    return vector_codes.compression_report(_table(spark, tables_dir, "embeddings"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark them."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents"))
