"""The jobs of this package: each reads its tables below ``data_dir`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.config import new_run_dir
from geosight.llm import (
    decontamination, language_id, language_model, main_text, near_duplicates, pieces, quality_rules, repeated_passages,
    shards, token_files,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.page_texts(table(spark, data_dir, "pages"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is good enough to keep."""
    documents = table(spark, data_dir, "documents")
    model = quality_rules.fit_quality(documents, table(spark, data_dir, "labels"))
    return quality_rules.quality_report(documents, model)


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    return decontamination.decontamination_report(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def write_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Encode all documents into token files, and list every document as read back from them."""
    documents = table(spark, data_dir, "documents")
    files = token_files.write_token_files(
        documents, tokenizer or tokenizer_file("word_bpe_49k.json"), path or new_run_dir(spark, "tokens"))
    return token_files.token_file_report(files, documents.schema["doc_id"].dataType.simpleString())


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    return shards.shard_report(table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return language_model.score_documents(table(spark, data_dir, "documents"), fold == 1)


def encode_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, segmented with merge-dropout, and whether they decode to the same text."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.with_pieces(documents, model or tokenizer_file("piece_bpe_32k.model")).drop("text")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of at least 50 words that stands in several documents, with its place in each of them."""
    return repeated_passages.repeated_passages(table(spark, data_dir, "documents"))


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of two thirds of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return language_id.language_report(table(spark, data_dir, "documents"), fold == 1)
