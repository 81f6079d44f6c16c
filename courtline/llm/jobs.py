"""The operators applied to whole tables: one function per job, taking a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (
    clusters,
    exact_dedup,
    html_text,
    id_files,
    languages,
    license_scan,
    mixing,
    neighbours,
    ngram_join,
    pieces,
    resampling,
    toxicity,
)
from courtline.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each one is a copy of, and how many copies there are."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    found = mixing.mixture(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return toxicity.scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files and reads back where each one lies in them."""
    written = run_folder(spark, "token-ids")
    id_files.write(_table(spark, folder, "documents"), written, _tokenizer_file("byte_bpe_50k.json"))
    return id_files.read(spark, written).drop("ids")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return pieces.encode_documents(_table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with the scores of all documents."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector."""
    return clusters.cluster(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known language."""
    return languages.predictions(_table(spark, folder, "documents"))
