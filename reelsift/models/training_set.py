"""Training data for classifiers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from contextlib import ExitStack
from typing import Any, Self, TypeVar

from pyspark.sql import DataFrame

from reelsift.models.binning import BinnedRows, binned
from reelsift.models.replicas import Replicas, shard_count
from reelsift.operators.blocks import RowBlocks, SampleBlock, pack_samples

Form = TypeVar("Form")


class TrainingSet:
    """A ``(row_id, label, features)`` DataFrame and the cached representations of it used for training.

    An optional ``weight`` column weights each row's loss. Each representation is built lazily and shared by all fits
    until the ``with`` block exits, so fitting ten models costs one shuffle and one copy of the data. Set ``is_dealt``
    if the rows are already partitioned by ``repartition_by_id_hash`` to skip that shuffle too.
    """

    def __init__(self, rows: DataFrame, is_dealt: bool = False):
        self.rows, self._is_dealt = rows, is_dealt
        self._forms: dict[Hashable, Any] = {}
        self._caches = ExitStack()
        self._lock = threading.RLock()

    def count(self) -> int:
        return self._made_once("count", self.rows.count)

    def blocks(self) -> RowBlocks[SampleBlock]:
        def build_blocks() -> RowBlocks[SampleBlock]:
            return self._caches.enter_context(
                pack_samples(self.rows, self.count(), is_dealt=self._is_dealt)
            )

        return self._made_once("blocks", build_blocks)

    def binned(self, max_bins: int) -> BinnedRows:
        return self._made_once(
            max_bins,
            lambda: self._caches.enter_context(binned(self.blocks(), max_bins)),
        )

    def replicas(self, count: int) -> Replicas:
        def build_shards() -> RowBlocks[SampleBlock]:
            return self._caches.enter_context(
                pack_samples(self.rows, self.count(), shard_count(self.count(), count))
            )

        return Replicas(
            self.rows.sparkSession,
            self._made_once(("shares", count), build_shards),
            count,
        )

    def _made_once(self, key: Hashable, factory: Callable[[], Form]) -> Form:
        with self._lock:
            if key not in self._forms:
                self._forms[key] = factory()
            return self._forms[key]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._caches.close()
