"""Five-stage pipeline from raw documents to packed training sequences, with intermediate results stored as Parquet.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``. All stages except the last preserve the schema of ``docs``. Null and empty texts pass every filter and
are packed as a single end-of-text token. Long texts are not truncated, ties are broken by the smaller id, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.llm.decontamination import Decontaminator
from reelsift.llm.near_duplicates import NearDuplicateDetector
from reelsift.llm.packing import SequencePacker
from reelsift.llm.passages import PassageDeduplicator
from reelsift.llm.queries import read_table, load_training_encoder
from reelsift.llm.toxicity import ToxicityModel
from reelsift.session import materialize_columns


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows whose text it flags."""
    return ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    ).drop(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Rows with null ids are all kept."""
    return NearDuplicateDetector().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents left with no words.

    Rows with null ids are unchanged.
    """
    return PassageDeduplicator().remove(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text overlaps a benchmark item."""
    return Decontaminator().drop(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into cost-balanced sequences of 2,048 token ids, each with a list of its document segments."""
    return SequencePacker().pack(docs, load_training_encoder(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs
