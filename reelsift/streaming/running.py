"""Helpers for starting streaming jobs and backfilling them from a stored table."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelsift.sources.artifacts import read_json, write_json
from reelsift.sources.json_files import file_split, number_lines
from reelsift.sources.schemas import LINES

SourceFormat = Literal["json", "parquet"]

BACKFILL_BATCHES = 3
FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir``. Files beyond ``files_per_batch`` are deferred to later batches."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def read_line_stream(
    spark: SparkSession,
    source_dir: str,
    source_format: SourceFormat,
    files_per_batch: int,
) -> DataFrame:
    """Stream JSON Lines files, or Parquet files of ``(line_no, line)``, as input for ``start_line_stream``."""
    if source_format == "parquet":
        return read_parquet_stream(spark, source_dir, LINES, files_per_batch)
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        source_dir
    )
    return text_df.select(F.col("value").alias("line"), file_split())


def start_line_stream(
    lines: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream of ``(line_no, line)`` batches. If absent, ``line_no`` is assigned sequentially across batches."""

    def number_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two files so that a replayed batch can still read the previous cumulative line count.
        previous_path, current_path = (
            f"{output_dir}/line_counts/{i % 2}.json" for i in (batch_id - 1, batch_id)
        )
        numbered_df = number_lines(batch_df)
        offset = read_json(batch_df.sparkSession, previous_path) if batch_id else 0
        write_json(batch_df.sparkSession, current_path, offset + numbered_df.count())
        write_batch(
            numbered_df.withColumn("line_no", F.col("line_no") + offset), batch_id
        )

    return start_stream(
        lines,
        write_batch if "line_no" in lines.columns else number_and_write,
        output_dir,
        interval,
    )


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval`` (e.g. ``'1 minute'``). If unset, process the available data and stop.

    The checkpoint is stored under ``output_dir``. After a restart, the last batch may be replayed with the same ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def backfill(
    df: DataFrame,
    key: str,
    source_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    n_batches: int = BACKFILL_BATCHES,
) -> None:
    """Backfill a streaming job from a stored table, in ascending ranges of the integer column ``key``.

    The job is resumed once per range, after all of that range's files are written to ``source_dir``. It can then
    continue with any new files that arrive there.
    """
    min_key, max_key = (bound or 0 for bound in df.agg(F.min(key), F.max(key)).first())
    boundaries = sorted(
        {
            min_key + (max_key + 1 - min_key) * i // n_batches
            for i in range(n_batches + 1)
        }
    )
    for start, next_start in itertools.pairwise(boundaries):
        df.where(F.col(key).between(start, next_start - 1)).write.mode(
            "append"
        ).parquet(source_dir)
        start_job(
            read_parquet_stream(df.sparkSession, source_dir, df.schema)
        ).awaitTermination()
