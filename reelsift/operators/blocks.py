"""Cached NumPy row blocks for iterative algorithms that make many passes over the same table.

Each pass computes a bounded-size partial result per block and combines the results with a tree reduction. Rows are
hash-partitioned into blocks by id and partial results are combined in a fixed order, so a fit is bitwise reproducible
regardless of input partitioning or recomputation of lost blocks. Blocks are stored in an RDD because each pass is
imperative work on a whole partition, and planning a query for each of hundreds of passes would double their cost.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import itemgetter
from typing import Any, Generic, NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.vectors import to_matrix
from reelsift.session import ship_package

Block = TypeVar("Block")
Other = TypeVar("Other")

# A task holds one block in memory at a time: 80 MB at 150 features.
BLOCK_ROWS = 65_536
MAX_BLOCKS_PER_PARTITION = 8

# Limits on the number and total size of partial results combined in one task or on the driver.
MAX_FAN_IN = 64
MAX_COLLECT_BYTES = 64 * 1024 * 1024
# Above this total size, partial results are combined on an executor instead of the driver.
MAX_COLLECTED_BYTES = 2 * 1024 * 1024

# Fetching a task's result takes about as long as processing this many rows.
_ROWS_PER_RESULT = 1024


def partition_count(n_rows: int) -> int:
    """Return the number of partitions for a table, based only on its row count.

    More partitions mean shorter tasks but more results to fetch. A power of two near the square root balances the two
    until partitions reach their maximum size; beyond that, the count grows linearly with the rows.
    """
    balanced_count = 2 ** max(1, round(math.log2(n_rows / _ROWS_PER_RESULT) / 2))
    return max(
        balanced_count, math.ceil(n_rows / (MAX_BLOCKS_PER_PARTITION * BLOCK_ROWS))
    )


def repartition_by_id_hash(
    rows: DataFrame,
    n_rows: int,
    row_id: str = "row_id",
    n_partitions: int | None = None,
) -> DataFrame:
    """Repartition ``rows`` and sort each partition by id hash, so that a seeded fit is reproducible."""
    if not n_rows:
        raise ValueError("cannot fit or validate on an empty table")
    partitioned = rows.repartition(n_partitions or partition_count(n_rows), row_id)
    return partitioned.sortWithinPartitions(F.xxhash64(row_id), row_id)


def row_slices(n_rows: int, size: int) -> Iterator[slice]:
    """Return consecutive slices of at most ``size`` rows, to bound memory use by processing in chunks."""
    return (slice(start, min(start + size, n_rows)) for start in range(0, n_rows, size))


@dataclass(frozen=True)
class RowBlocks(Generic[Block]):
    """A cached RDD of blocks. Use it as a context manager to unpersist on exit."""

    rdd: RDD
    n_rows: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        row_id: str,
        to_block: Callable[[pa.Table], Block],
        n_rows: int,
        n_partitions: int | None = None,
        block_rows: int | None = None,
        is_dealt: bool = False,
    ) -> RowBlocks[Block]:
        """Hash-partition the ``n_rows`` rows into blocks by their unique ``row_id``; each block is a random subset.

        Set ``is_dealt`` to skip the shuffle if ``repartition_by_id_hash`` has already been applied.
        """
        ship_package(rows.sparkSession)
        pack_partition = partial(_pack_partition, to_block, block_rows or BLOCK_ROWS)
        partitioned = (
            rows
            if is_dealt and n_rows
            else repartition_by_id_hash(rows, n_rows, row_id, n_partitions)
        )
        packed = partitioned.mapInArrow(pack_partition, "block binary")
        return cls(
            packed.rdd.map(_unpack_block).persist(StorageLevel.MEMORY_AND_DISK), n_rows
        )

    def map(
        self, transform: Callable[[Block], Other], max_partitions: float = math.inf
    ) -> RowBlocks[Other]:
        """Transform each block and cache the result, merging partitions round-robin down to ``max_partitions``."""
        mapped = self.rdd.map(transform)
        if mapped.getNumPartitions() > max_partitions:
            keyed = mapped.mapPartitionsWithIndex(
                partial(_key_round_robin, max_partitions)
            )
            mapped = (
                keyed.partitionBy(max_partitions, int)
                .values()
                .mapPartitions(_values_sorted_by_key)
            )
        return RowBlocks(mapped.persist(StorageLevel.MEMORY_AND_DISK), self.n_rows)

    def checkpoint(self) -> None:
        """Eagerly checkpoint the blocks to the shared directory, so lost blocks are read back instead of recomputed."""
        self.rdd.checkpoint()
        self.rdd.count()

    def sum(self, map_block: Callable[[Block], Other], result_bytes: int = 1) -> Other:
        """Sum the results of ``map_block`` over all blocks; tuples are added element-wise."""
        return self.reduce(map_block, add_results, result_bytes)

    def reduce(
        self,
        map_block: Callable[[Block], Other],
        combine: Callable[[Other, Other], Other],
        result_bytes: int = 1,
        finalize: Callable[[Other], Any] = lambda total: total,
    ) -> Any:
        """Apply ``map_block`` to each block, combine the results in block order, then apply ``finalize``.

        Pass ``result_bytes`` for large results so they are finalized on an executor and only the output is collected.
        """
        partials = self.partial_results(map_block, combine, result_bytes)
        if self.rdd.getNumPartitions() * result_bytes <= MAX_COLLECTED_BYTES:
            result = finalize(reduce(combine, partials.collect()))
        else:
            partials = _reduce_partition_groups(
                partials, combine, partials.getNumPartitions()
            ).map(finalize)
            [result] = partials.collect()
        partials.cleanShuffleDependencies()
        return result

    def partial_results(
        self,
        map_block: Callable[[Block], Other],
        combine: Callable[[Other, Other], Other],
        result_bytes: int,
        n_readers: int = 1,
    ) -> RDD:
        """Return at most one result per partition, in block order, tree-reduced to fit across ``n_readers`` tasks."""
        fan_in, max_partitions = (
            max(2, min(n * MAX_COLLECT_BYTES // result_bytes, MAX_FAN_IN))
            for n in (1, n_readers)
        )
        partials = self.rdd.map(map_block).mapPartitions(
            partial(_reduce_partition, combine)
        )
        while partials.getNumPartitions() > max_partitions:
            partials = _reduce_partition_groups(partials, combine, fan_in)
        return partials

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.rdd.unpersist()
        self.rdd.cleanShuffleDependencies()


def _pack_partition(
    to_block: Callable[[pa.Table], Block],
    block_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch(block_rows, batches):
        yield pa.record_batch(
            {"block": [pickle.dumps(to_block(table), pickle.HIGHEST_PROTOCOL)]}
        )


def _rebatch(n_rows: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch into tables of up to ``n_rows`` rows, so blocks do not depend on the session's Arrow batch size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows > n_rows:
            yield table.slice(0, n_rows)
            table = table.slice(n_rows)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _unpack_block(row: tuple[bytes]) -> Any:
    return pickle.loads(row[0])


def add_results(left: Any, right: Any) -> Any:
    return (
        tuple(map(add_results, left, right))
        if isinstance(left, tuple)
        else left + right
    )


def _reduce_partition(
    combine: Callable[[Other, Other], Other], results: Iterator[Other]
) -> Iterator[Other]:
    exempt_imports_from_collection()
    if (first := next(results, None)) is not None:
        yield reduce(combine, results, first)


@cache
def exempt_imports_from_collection() -> None:
    """Freeze live objects once per worker: GC runs after each task and scanning libraries can cost more than a pass."""
    gc.collect()
    gc.freeze()


def _reduce_partition_groups(
    partials: RDD, combine: Callable[[Other, Other], Other], fan_in: int
) -> RDD:
    keyed = partials.mapPartitionsWithIndex(partial(_key_by_group, fan_in))
    groups = keyed.partitionBy(
        math.ceil(partials.getNumPartitions() / fan_in), int
    ).values()
    return groups.mapPartitions(_values_sorted_by_key).mapPartitions(
        partial(_reduce_partition, combine)
    )


def _key_round_robin(
    n_keys: int, index: int, blocks: Iterable[Block]
) -> Iterator[tuple[int, tuple[tuple, Block]]]:
    return (
        (index % n_keys, ((index, position), block))
        for position, block in enumerate(blocks)
    )


def _key_by_group(
    fan_in: int, index: int, results: Iterable[Other]
) -> Iterator[tuple[int, tuple[int, Other]]]:
    return ((index // fan_in, (index, result)) for result in results)


def _values_sorted_by_key(numbered: Iterable[tuple[int, Other]]) -> Iterator[Other]:
    return map(itemgetter(1), sorted(numbered, key=itemgetter(0)))


class SampleBlock(NamedTuple):
    """A block of labelled rows, stored as parallel arrays."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SampleBlock:
        ids, labels, weights, folds = (
            table[name].to_numpy() for name in ("row_id", "label", "weight", "fold")
        )
        return cls(ids, to_matrix(table["features"]), labels, weights, folds)

    @classmethod
    def concatenate(cls, blocks: Iterable[SampleBlock]) -> SampleBlock:
        return cls(*map(np.concatenate, zip(*blocks)))

    def take(self, rows: np.ndarray) -> SampleBlock:
        return SampleBlock(*(column[rows] for column in self))

    def n_features(self) -> int:
        return self.features.shape[1]

    def class_weights(self) -> np.ndarray:
        """Return the total sample weight for each of labels 0 and 1."""
        return np.bincount(self.labels, self.weights, 2)

    def random_generator(self, seed: int, iteration: int) -> np.random.Generator:
        """Return a generator seeded per block and iteration, so task retries are deterministic."""
        return np.random.default_rng([seed, iteration, abs(int(self.ids[0]))])


def pack_samples(
    samples: DataFrame,
    n_rows: int,
    n_partitions: int | None = None,
    is_dealt: bool = False,
) -> RowBlocks[SampleBlock]:
    """Pack ``(row_id, label, features)`` rows into blocks. ``weight`` defaults to 1 and ``fold`` to 0."""
    defaults = {"weight": F.lit(1.0), "fold": F.lit(0)}
    with_defaults = samples.withColumns(
        {name: value for name, value in defaults.items() if name not in samples.columns}
    )
    projected = with_defaults.select("row_id", "features", "label", *defaults)
    return RowBlocks.pack(
        projected,
        "row_id",
        SampleBlock.from_arrow,
        n_rows,
        n_partitions,
        is_dealt=is_dealt,
    )
