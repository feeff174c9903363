"""Streaming job that scores review text to flag likely spoilers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelsift.models.reviews import TextClassifier
from reelsift.operators.splits import with_label
from reelsift.sources.increments import INCREMENT, Increments
from reelsift.sources.json_files import parse_records
from reelsift.sources.schemas import REVIEW_FIELDS
from reelsift.streaming.running import start_line_stream


def start_scoring(
    lines: DataFrame, model_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append predictions from a saved ``TextClassifier`` to ``scores``. No text is shuffled or kept in state."""
    model = TextClassifier.load(lines.sparkSession, model_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = model.transform(
            with_label(parse_records(batch_df, REVIEW_FIELDS))
        )
        scores = predictions.select("line_no", "label", "probability", "prediction")
        Increments(batch_df.sparkSession, f"{output_dir}/scores").write(
            scores, batch_id
        )

    return start_line_stream(lines, write_batch, output_dir, interval)


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return Increments(spark, f"{output_dir}/scores").read().drop(INCREMENT)
