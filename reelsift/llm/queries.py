"""LLM corpus queries with production settings. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.decontamination import Decontaminator
from reelsift.llm.language import LanguageModel
from reelsift.llm.near_duplicates import NearDuplicateDetector
from reelsift.llm.packing import SequencePacker
from reelsift.llm.passages import PassageDeduplicator
from reelsift.llm.quality_rules import apply_quality_rules
from reelsift.llm.site_quality import QualityClassifier, extract_quality_features
from reelsift.llm.token_counts import count_tokens
from reelsift.llm.token_files import TokenFiles
from reelsift.llm.tokenizing import DocumentEncoder, tokenizer_path
from reelsift.llm.toxicity import ToxicityModel
from reelsift.session import scratch_path
from reelsift.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, sequence_cost double"""
TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_training_encoder(spark: SparkSession) -> DocumentEncoder:
    return DocumentEncoder.from_file(
        spark, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier document, and report what was removed."""
    report = PassageDeduplicator().report(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id",
        (F.col("n_removed_words") > 0).alias("has_repeats"),
        "n_words",
        "n_removed_words",
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by at least 80% Jaccard similarity on 4-word shingles."""
    return NearDuplicateDetector(shingle_words=4).cluster(
        read_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items each document overlaps, allowing up to three substitutions in 16 words."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    features_df = extract_quality_features(
        read_table(spark, data_dir, "documents"), F.col("source"), F.col("lang")
    )
    return QualityClassifier.fit(
        features_df, read_table(spark, data_dir, "labels")
    ).score(features_df)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result and outlier check within its language and source."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "scope"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    predictions = LanguageModel.fit(documents.where(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 2,048 tokens and return the location of each piece."""
    sequences = SequencePacker().pack(
        read_table(spark, data_dir, "documents"),
        load_training_encoder(spark),
        as_bytes=True,
    )
    pieces = sequences.select(
        "sequence_id", F.col("cost").alias("sequence_cost"), "ids", F.inline("pieces")
    )
    checksum = F.expr(
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length)))"
    ).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as bit-packed token ids, then read back each document's offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    token_files = TokenFiles.write(
        documents, load_training_encoder(spark), scratch_path(spark, "tokens")
    )
    n_tokens = F.expr("length(ids) div 4").alias("n_tokens")
    return token_files.documents(as_bytes=True).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over 1,024 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )
