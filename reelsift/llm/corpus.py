"""Shared Spark helpers for the corpus operators: batched text processing, bounded sampling and result joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsift.llm.ragged import chunk_boundaries
from reelsift.operators.blocks import exempt_imports_from_collection
from reelsift.operators.joins import broadcast_if_small
from reelsift.session import materialize, ship_package
from reelsift.sources.tables import ensure_parallelism

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds memory usage per task.
SLICE_BYTES = 2 * 1024 * 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, pruning other columns to avoid reads and name collisions."""
    return ensure_parallelism(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
        ),
        "doc_id",
    )


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text).alias("text_key")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(chunk_boundaries(sizes, max_bytes)):
            yield batch.slice(start, stop - start)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer in ``key_col`` changes, yielding ``(key, batch)`` pairs."""
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(batch)]
        ):
            yield int(keys[start]), batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to Arrow arrays, NumPy arrays or lists.

    Several copies of each batch are held off-heap, and Spark's default batch size allows tens of megabytes of text.
    This therefore sets the session's Arrow batch byte limit unless one is already configured.
    """
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        exempt_imports_from_collection()
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each size-limited batch of ``df``. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, slice_batches(batches)), schema)


def map_text_features(
    df: DataFrame, extract_features: Callable[[pa.Array], Columns], feature_schema: str
) -> DataFrame:
    """Replace ``text`` in each row with the ``feature_schema`` columns computed by ``extract_features``."""
    passthrough_schema = df.drop("text").schema

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {
            name: batch[name] for name in passthrough_schema.names
        } | extract_features(batch["text"])

    return map_texts(
        df,
        process_batch,
        StructType([*passthrough_schema, *StructType.fromDDL(feature_schema)]),
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its upstream shuffle files without waiting for garbage collection."""
    materialized_df, rdd = materialize(df), df.rdd
    # Spark only cleans up resolved dependencies, and toDebugString() forces them to be resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies()
    return materialized_df


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, nesting the original columns in the struct ``doc``.

    ``results`` must be materialized and unique on ``(doc_id, text_key)``. It is broadcast if small enough; otherwise
    a shuffle join is used, and adaptive execution splits partitions skewed by heavily duplicated rows. Texts are hashed
    before the join, so they are only shuffled if the caller uses them downstream.
    """
    join_keys = F.col("doc_id").cast("bigint").alias("own_id"), text_key(
        F.col("text").cast("string")
    ).alias("own_key")
    keyed_df = docs.select(F.struct("*").alias("doc"), *join_keys)
    condition = F.expr("own_id <=> doc_id AND own_key = text_key")
    return keyed_df.join(broadcast_if_small(results), condition, "left").drop(
        "own_id", "own_key", "doc_id", "text_key"
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``doc_id`` hashes, independent of how ``df`` is partitioned.

    Rows are prefiltered by hash, so the final sort sees about twice ``max_rows`` regardless of input size.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(sample_key <= fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` for documents labelled consistently 0 or 1, ignoring null and non-binary labels."""
    typed_df = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
    )
    means = (
        typed_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return means.where("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )
