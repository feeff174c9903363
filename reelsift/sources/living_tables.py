"""Tables that incremental loads and streaming jobs update without a full rewrite.

Both tables accept an optional increment number. Streaming jobs pass their batch ID to make writes idempotent: a
batch replayed after a restart reads only earlier batches and overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.text import text_digest
from reelsift.operators.dedupe import deduplicate_by_text, keep_latest_per_key
from reelsift.operators.joins import broadcast_if_small, fits_broadcast
from reelsift.session import materialize
from reelsift.sources.increments import INCREMENT, Increments

# Upsert tables write a full snapshot when the increment number is a multiple of this, which bounds the read cost.
SNAPSHOT_INTERVAL = 20
COMPACTION_FACTOR = 8

_DIGEST_COLUMN = "text_digest"


class ReviewTable:
    """An append-only table of reviews, deduplicated by text. Merges read only the stored text digests.

    Digests are also compacted under ``_digests`` in groups of 8, 64, 512, etc. increments. A merge therefore reads
    at most seven directories per compaction level, regardless of the number of earlier increments.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._increments = Increments(spark, path)

    def read(self) -> DataFrame:
        return self._increments.read().drop(_DIGEST_COLUMN, INCREMENT)

    def merge(
        self, reviews: DataFrame, order_by: str, increment: int | None = None
    ) -> None:
        """Append the first review, ordered by ``order_by``, for each text that is not already in the table."""
        increment = self._increments.next_number() if increment is None else increment
        new_df = deduplicate_by_text(reviews, order_by).withColumn(
            _DIGEST_COLUMN, text_digest(F.col("review_text"))
        )
        if digest_paths := self.digest_folders(before=increment):
            new_df = materialize(new_df)
            existing_df = self._read_digests(digest_paths)
            if fits_broadcast(new_df.select(_DIGEST_COLUMN)):
                # Avoid shuffling the stored table. Matches are a subset of the new digests, so they fit a broadcast.
                existing_df = F.broadcast(
                    materialize(
                        existing_df.join(
                            F.broadcast(new_df.select(_DIGEST_COLUMN)),
                            _DIGEST_COLUMN,
                            "semi",
                        )
                    )
                )
            new_df = new_df.join(existing_df, _DIGEST_COLUMN, "anti").select(
                *new_df.columns
            )
            if new_df.isEmpty():
                return
        self._increments.write(new_df, increment)

    def digest_folders(self, before: int) -> list[str]:
        """Return the fewest digest directories covering all increments prior to ``before``, compacting as needed."""
        paths, span = [], 1
        while before:
            while before % (span * COMPACTION_FACTOR):
                before -= span
                paths += self._compacted(before, span)
            span *= COMPACTION_FACTOR
        return paths

    def _compacted(self, first: int, span: int) -> list[str]:
        """Compact ``span`` increments starting at ``first`` if needed. Return ``[path]``, or ``[]`` if all are empty."""
        increments = self._increments
        level = (
            increments
            if span == 1
            else Increments(increments.spark, f"{increments.path}/_digests/{span}")
        )
        if span > 1 and not level.is_committed(first):
            step = span // COMPACTION_FACTOR
            if paths := [
                path
                for start in range(first, first + span, step)
                for path in self._compacted(start, step)
            ]:
                level.write(self._read_digests(paths).hint("rebalance"), first)
        return [level.folder(first)] if level.is_committed(first) else []

    def _read_digests(self, paths: Sequence[str]) -> DataFrame:
        return self._increments.spark.read.schema(f"{_DIGEST_COLUMN} binary").parquet(
            *paths, recursiveFileLookup=True
        )


class UpsertTable:
    """A merge-on-read table with one row per key, stored as the latest snapshot plus subsequent changes."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._increments = Increments(spark, path)
        self._keys = list(keys)

    def exists(self, before: int | None = None) -> bool:
        return next(self._increments.newest_first(before), None) is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current state of the table, or its state prior to increment ``before``."""
        increment_ids = []
        for increment_id in self._increments.newest_first(before):
            increment_ids.append(increment_id)
            if increment_id % SNAPSHOT_INTERVAL == 0:
                break
        snapshot = self._increments.read(increment_ids[-1:]).drop(INCREMENT)
        if not (delta_ids := increment_ids[:-1]):
            return snapshot
        changes = self._increments.read(delta_ids)
        unchanged = snapshot.join(
            broadcast_if_small(changes.select(*self._keys)), self._keys, "anti"
        )
        return (
            keep_latest_per_key(changes, self._keys, INCREMENT)
            .select(*snapshot.columns)
            .unionByName(unchanged)
        )

    def rows_with_keys_of(
        self, rows: DataFrame, before: int | None = None
    ) -> DataFrame:
        return self.read(before).join(
            broadcast_if_small(rows.select(*self._keys)), self._keys, "semi"
        )

    def upsert(self, changes: DataFrame, increment: int | None = None) -> None:
        """Insert or replace entire rows by key. Keys must be unique in ``changes``."""
        increment = self._increments.next_number() if increment is None else increment
        if increment % SNAPSHOT_INTERVAL == 0 and self.exists(before=increment):
            changes = changes.unionByName(
                self.read(before=increment).join(changes, self._keys, "anti")
            )
        self._increments.write(changes, increment)
