"""Parquet-to-Parquet jobs for the LLM operators. Tables are never overwritten, so use a new directory for each output."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelsift.llm.decontamination import Decontaminator
from reelsift.llm.language import LanguageModel
from reelsift.llm.near_duplicates import NearDuplicateDetector
from reelsift.llm.packing import SequencePacker
from reelsift.llm.passages import PassageDeduplicator
from reelsift.llm.quality_rules import apply_quality_rules
from reelsift.llm.site_quality import (
    QualityClassifier,
    extract_quality_features,
    url_host,
    url_section,
)
from reelsift.llm.token_counts import count_tokens
from reelsift.llm.token_files import TokenFiles
from reelsift.llm.tokenizing import DocumentEncoder
from reelsift.llm.toxicity import ToxicityModel


def train_toxicity(
    spark: SparkSession, docs_path: str, labels_path: str, model_dir: str
) -> None:
    """Train and save a toxicity model on documents labelled 0 or 1 in the 'toxic' column of the labels table."""
    ToxicityModel.fit(
        spark.read.parquet(docs_path), spark.read.parquet(labels_path)
    ).save(spark, model_dir)


def drop_toxic(
    spark: SparkSession,
    docs_path: str,
    model_dir: str,
    output_dir: str,
    threshold: float = 0.5,
) -> None:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    ToxicityModel.load(spark, model_dir).drop(
        spark.read.parquet(docs_path), threshold
    ).write.parquet(output_dir)


def train_language(spark: SparkSession, docs_path: str, model_dir: str) -> None:
    """Train and save a language identification model on documents with a non-null 'lang'."""
    LanguageModel.fit(spark.read.parquet(docs_path)).save(spark, model_dir)


def identify_language(
    spark: SparkSession, docs_path: str, model_dir: str, output_dir: str
) -> None:
    """Predict each document's language with a saved model and write the predictions."""
    LanguageModel.load(spark, model_dir).predict(
        spark.read.parquet(docs_path)
    ).write.parquet(output_dir)


def score_quality(
    spark: SparkSession,
    docs_path: str,
    labels_path: str,
    output_dir: str,
    url_column: str = "url",
) -> None:
    """Write a quality score for each document, based on its text and its URL's host and first path segment."""
    features = extract_quality_features(
        spark.read.parquet(docs_path), url_host(url_column), url_section(url_column)
    )
    QualityClassifier.fit(features, spark.read.parquet(labels_path)).score(
        features
    ).write.parquet(output_dir)


def find_outliers(spark: SparkSession, docs_path: str, output_dir: str) -> None:
    """Write each document's text statistics and whether it is an outlier for its 'lang' and 'source'."""
    apply_quality_rules(spark.read.parquet(docs_path)).write.parquet(output_dir)


def drop_near_duplicates(
    spark: SparkSession,
    docs_path: str,
    output_dir: str,
    shingle_words: int = NearDuplicateDetector.shingle_words,
    percent: int = NearDuplicateDetector.percent,
) -> None:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    NearDuplicateDetector(shingle_words, percent).drop(
        spark.read.parquet(docs_path)
    ).write.parquet(output_dir)


def cut_passages(
    spark: SparkSession,
    docs_path: str,
    output_dir: str,
    min_words: int = PassageDeduplicator.min_words,
    similarity: float = PassageDeduplicator.similarity,
) -> None:
    """Remove passages that duplicate text from a document with a smaller id."""
    PassageDeduplicator(min_words, similarity=similarity).remove(
        spark.read.parquet(docs_path)
    ).write.parquet(output_dir)


def decontaminate(
    spark: SparkSession,
    docs_path: str,
    benchmark_path: str,
    output_dir: str,
    window: int = Decontaminator.window,
    substitutions: int = Decontaminator.substitutions,
) -> None:
    """Drop documents that overlap any item in a benchmark table with columns 'item_id' and 'text'."""
    docs = spark.read.parquet(docs_path)
    benchmark = spark.read.parquet(benchmark_path)
    Decontaminator(window, substitutions).drop(docs, benchmark).write.parquet(
        output_dir
    )


def write_token_counts(
    spark: SparkSession, docs_path: str, tokenizer_file: str, output_dir: str
) -> None:
    """Write each document's byte count and token count, using a byte-level BPE tokenizer."""
    count_tokens(spark.read.parquet(docs_path), tokenizer_file).write.parquet(
        output_dir
    )


def write_tokens(
    spark: SparkSession,
    docs_path: str,
    tokenizer_file: str,
    end_id: int,
    output_dir: str,
) -> None:
    """Tokenize each document, append the end token, and write the token ids as bit-packed files."""
    encoder = DocumentEncoder.from_file(spark, tokenizer_file, end_id)
    TokenFiles.write(spark.read.parquet(docs_path), encoder, output_dir)


def pack(
    spark: SparkSession,
    docs_path: str,
    tokenizer_file: str,
    end_id: int,
    output_dir: str,
    capacity: int = SequencePacker.capacity,
) -> None:
    """Pack the documents' token ids into training sequences of roughly equal compute cost."""
    encoder = DocumentEncoder.from_file(spark, tokenizer_file, end_id)
    SequencePacker(capacity).pack(spark.read.parquet(docs_path), encoder).write.parquet(
        output_dir
    )
