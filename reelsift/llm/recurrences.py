"""An exact index of the shingle or window hashes that occur in multiple documents.

Texts are partitioned into blocks of about ``SLICE_BYTES``. Each block shuffles its distinct hashes to buckets as packed
arrays and receives statistics for those that recur. This avoids one row per hash and bucket skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    split_batches_by_key,
    materialize_and_release_shuffles,
    slice_batches,
)
from reelsift.llm.ragged import RaggedArray, index_in

KEYS_PER_BUCKET = 500_000
# Join blocks to their key statistics in this many rounds, so only a fraction of the texts is shuffled at a time.
N_ROUNDS = 2

# Maps a slice of texts to (uniformly distributed hashes, row index of each, whether each queries earlier documents).
KeyExtractor = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray | bool]
]

# ``doc_id`` is the first document with the key and ``asks`` its query flag. ``wanted`` means a later one queries it.
_ENTRY_DTYPE = np.dtype(
    [("key", "i8"), ("doc_id", "i8"), ("count", "u4"), ("asks", "?"), ("wanted", "?")]
)
_KEY_STATS_SCHEMA = (
    "block int, key array<bigint>, first_id array<bigint>, n_holders array<bigint>"
)


class KeyStats:
    """Corpus-wide statistics for the recurring keys of one block."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self._lists = pa.concat_batches(batches)

    def look_up(self, keys: np.ndarray, *fields: str) -> list[np.ndarray]:
        """Return the requested ``fields`` for each key, with 0 for keys that have no statistics."""
        indices = index_in(keys.view(np.int64), self._lists["key"].flatten())
        return [np.append(self._lists[name].flatten(), 0)[indices] for name in fields]


def assign_blocks(texts: DataFrame, n_bytes: int) -> DataFrame:
    """Add a hash-based ``block`` column. ``n_bytes`` is the approximate total size of the texts."""
    n_blocks = max(math.ceil(n_bytes / SLICE_BYTES), N_ROUNDS * task_count(texts))
    return texts.withColumn(
        "block", F.pmod(F.hash("doc_id", "text_key"), F.lit(n_blocks))
    )


def cluster_by_block(rows: DataFrame) -> DataFrame:
    """Repartition and sort so that each block's rows are contiguous, with null ``doc_id`` rows first."""
    return rows.repartition("block").sortWithinPartitions("block", "doc_id")


def task_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def find_recurring_keys(
    texts: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Return key statistics per ``block``, as rows with the arrays ``key``, ``first_id`` and ``n_holders``.

    A key is included if it is queried by any document other than the first one containing it. ``n_keys`` is an
    estimate that only determines the number of buckets.
    """
    n_buckets = max(
        math.ceil(n_keys / KEYS_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, batch in split_batches_by_key(slice_batches(batches), "block"):
            keys, row_indices, is_query = extract_keys(batch)
            if len(keys):
                entries = np.zeros(len(keys), _ENTRY_DTYPE)
                entries["key"], entries["doc_id"] = (
                    keys.view(np.int64),
                    batch["doc_id"].to_numpy()[row_indices],
                )
                entries["asks"], entries["count"] = is_query, 1
                yield _serialize_entries(_merge_entries(entries), block, n_buckets)

    def aggregate_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, bucket_batches in groupby(
            split_batches_by_key(batches, "bucket"), itemgetter(0)
        ):
            bucket_rows = pa.concat_batches([batch for _, batch in bucket_batches])
            entries = _deserialize_entries(bucket_rows["entries"].to_pylist())
            stats = _merge_entries(entries.values)
            stats = stats[stats["wanted"]]
            idx = entries.with_values(index_in(entries.values["key"], stats["key"]))
            blocks, block_starts = np.unique(bucket_rows["block"], return_index=True)
            idx = RaggedArray(
                idx.values, idx.offsets[np.append(block_starts, len(idx))]
            ).where(idx.values >= 0)
            blocks, idx = blocks[idx.lengths > 0], idx.take(np.flatnonzero(idx.lengths))
            arrays = (
                idx.with_values(stats[name][idx.values].astype(np.int64))
                for name in ("key", "doc_id", "count")
            )
            yield {"block": blocks} | dict(
                zip(("key", "first_id", "n_holders"), map(RaggedArray.to_arrow, arrays))
            )

    packed = map_partitions(
        texts, emit_entries, "bucket int, block int, entries binary"
    )
    bucketed = packed.repartitionById(
        min(task_count(texts), n_buckets), "bucket"
    ).sortWithinPartitions("bucket", "block")
    return materialize_and_release_shuffles(
        map_partitions(bucketed, aggregate_buckets, _KEY_STATS_SCHEMA)
    )


def map_with_key_stats(
    texts: DataFrame,
    key_stats: DataFrame,
    map_fn: Callable[[pa.RecordBatch, KeyStats], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each slice of ``texts`` with its block's ``key_stats``, and materialize the result.

    Blocks without statistics produce no rows.
    """
    text_cols = texts.columns

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, block_batches in groupby(
            split_batches_by_key(slice_batches(batches), "block"), itemgetter(0)
        ):
            stats_batches = []
            for _, batch in block_batches:
                if n_stats_rows := batch["doc_id"].null_count:
                    stats_batches.append(batch[:n_stats_rows].drop_columns(text_cols))
                if stats_batches and n_stats_rows < len(batch):
                    yield map_fn(
                        batch[n_stats_rows:].select(text_cols), KeyStats(stats_batches)
                    )

    combined = texts.unionByName(key_stats, allowMissingColumns=True)
    rounds = (
        cluster_by_block(combined.where(F.col("block") % N_ROUNDS == i))
        for i in range(N_ROUNDS)
    )
    return reduce(
        DataFrame.union,
        [
            materialize_and_release_shuffles(map_partitions(df, map_blocks, schema))
            for df in rounds
        ],
    )


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Aggregate entries into one per key, in ascending key order."""
    entries = entries.take(entries["key"].argsort())
    is_boundary = np.concatenate(
        [[True], entries["key"][1:] != entries["key"][:-1], [True]]
    )
    merged = entries.compress(is_boundary[:-1])
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
    dup_idx = np.flatnonzero(is_duplicate[is_boundary[:-1]])
    starts = np.flatnonzero(is_boundary[:-1][is_duplicate])
    entries = entries.compress(is_duplicate)
    merged["doc_id"][dup_idx] = first_ids = np.minimum.reduceat(
        entries["doc_id"], starts
    )
    merged["count"][dup_idx] = np.minimum(
        np.add.reduceat(entries["count"], starts, dtype=np.int64), np.iinfo("u4").max
    )
    is_later = entries["doc_id"] > first_ids.repeat(
        np.diff(starts, append=len(entries))
    )
    merged["asks"][dup_idx] = np.logical_or.reduceat(
        entries["asks"] & ~is_later, starts
    )
    merged["wanted"][dup_idx] = np.logical_or.reduceat(
        entries["asks"] & is_later | entries["wanted"], starts
    )
    return merged


def _serialize_entries(entries: np.ndarray, block: int, n_buckets: int) -> Columns:
    """Serialize each bucket's entries as byte planes, so that ids and counts compress well in the shuffle.

    Buckets are key ranges, so the sorted ``entries`` only need to be sliced.
    """
    buckets = ((entries["key"] >> 32) + (1 << 31)) * n_buckets >> 32
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    planes = entries.view(np.uint8).reshape(len(entries), -1).T
    payloads = [
        planes[:, start:stop].copy().tobytes()
        for start, stop in pairwise([*starts.tolist(), len(entries)])
    ]
    return {
        "bucket": buckets[starts],
        "block": np.full(len(starts), block),
        "entries": payloads,
    }


def _deserialize_entries(payloads: list[bytes]) -> RaggedArray:
    planes = [
        np.frombuffer(payload, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for payload in payloads
    ]
    entries = np.ascontiguousarray(np.hstack(planes).T).view(_ENTRY_DTYPE).ravel()
    return RaggedArray.from_lengths(
        entries, np.array([chunk.shape[1] for chunk in planes])
    )
