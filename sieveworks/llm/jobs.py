"""The jobs of this package over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sieveworks.llm import (bpe, lattice_model, lexical_search, mixing, near_duplicates, near_vectors, pieces, quality, site_lines,
                            token_store)
from sieveworks.llm.storage import new_folder


def word_tokenizer() -> str:
    """The lower-case word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model() -> str:
    """The piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again; digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return bpe.round_trip_digests(docs, word_tokenizer())


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token id files with random access, and check each one by reading it back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_folder(spark, "tokens")
    token_store.write_tokens(docs, path, word_tokenizer(), end_id=2)
    return token_store.document_checksums(token_store.read_segments(spark, path))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, learning from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality.quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their site repeats on many pages."""
    return site_lines.drop_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the weighted word targets of their sources."""
    return mixing.mix_report(spark.read.parquet(f"{folder}/documents.parquet"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return near_duplicates.duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near duplicates of each embedding among those of its label."""
    return near_vectors.linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under the subword lattice model."""
    return lattice_model.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), word_tokenizer(), group="lang")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents into pieces with their spans and decode them again; digests of all three."""
    return pieces.round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), piece_model())


def find_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item, among all documents."""
    index = lexical_search.build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    return lexical_search.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
