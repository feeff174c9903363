"""Streaming job that parses and deduplicates reviews from JSON Lines input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelsift.operators.features import with_review_dates
from reelsift.sources.increments import INCREMENT, Increments
from reelsift.sources.json_files import accepted_records, decode_lines, rejected_lines
from reelsift.sources.living_tables import ReviewTable
from reelsift.sources.schemas import REVIEW_FIELDS
from reelsift.streaming.running import start_line_stream


def start_cleaning(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first review per distinct text to ``reviews``, and lines that are not JSON objects to ``rejected``.

    A duplicate can arrive years after the original, so no watermark could safely expire state. Deduplicating
    against the output table avoids keeping a second, unbounded copy of the texts in the state store.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        decoded = decode_lines(batch_df, REVIEW_FIELDS).persist()
        try:
            Increments(spark, f"{output_dir}/rejected").write(
                rejected_lines(decoded), batch_id
            )
            reviews = with_review_dates(accepted_records(decoded))
            ReviewTable(spark, f"{output_dir}/reviews").merge(
                reviews, "line_no", batch_id
            )
        finally:
            decoded.unpersist()

    return start_line_stream(lines, write_batch, output_dir, interval)


def read_accepted_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    return ReviewTable(spark, f"{output_dir}/reviews").read()


def read_rejected_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return Increments(spark, f"{output_dir}/rejected").read().drop(INCREMENT)
