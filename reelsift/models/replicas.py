"""Data-parallel SGD: in each round, a few model replicas take a bounded number of local steps and are then averaged.

The replica count is a hyperparameter, like the batch size. More rows mean more rounds per epoch, never more replicas
or longer rounds, so the optimizer behaves consistently at any table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import TypeVar

from pyspark import RDD
from pyspark.sql import SparkSession

from reelsift.operators.blocks import RowBlocks, SampleBlock, row_slices
from reelsift.session import scratch_path

State = TypeVar("State")
Result = TypeVar("Result")

REPLICAS = 4
ROWS_BETWEEN_AVERAGINGS = 4096
# Checkpoint interval in rounds. Limits a job's lineage and the amount of shuffled weight data on disk at once.
TURNS_PER_JOB = 32


def shard_count(n_rows: int, n_replicas: int) -> int:
    """Return the number of random shards needed to give each replica one shard per round."""
    return n_replicas * math.ceil(n_rows / (n_replicas * ROWS_BETWEEN_AVERAGINGS))


@dataclass(frozen=True)
class Replicas:
    """Cached training data with one shard per partition, processed in rounds by ``count`` replicas."""

    spark: SparkSession
    shares: RowBlocks[SampleBlock]
    count: int

    def turns(self) -> range:
        """Return the round indices of one epoch. Together, the rounds cover every row exactly once."""
        return range(self.shares.rdd.getNumPartitions() // self.count)

    def take_turn(
        self,
        index: int,
        state: State,
        train_fn: Callable[[State, SampleBlock, int], Result],
    ) -> list[Result]:
        """Run round ``index`` as one job, calling ``train_fn(state, shard, replica)`` on each non-empty shard."""
        sc = self.shares.rdd.context
        n_replicas = self.count
        broadcast_state = sc.broadcast(state)

        def train_partition(
            partition: int, blocks: Iterator[SampleBlock]
        ) -> Iterator[Result]:
            if shard_blocks := list(blocks):
                yield train_fn(
                    broadcast_state.value,
                    SampleBlock.concatenate(shard_blocks),
                    partition % n_replicas,
                )

        try:
            partitions = list(range(index * n_replicas, (index + 1) * n_replicas))
            return sc.runJob(
                self.shares.rdd.mapPartitionsWithIndex(train_partition),
                iter,
                partitions,
            )
        finally:
            broadcast_state.destroy()

    def take_all_turns(
        self,
        state: State,
        train_fn: Callable[[State, SampleBlock, int], Result],
        average_fn: Callable[[list[Result]], State],
    ) -> State:
        """Run one epoch and return the final state, for models too large to collect from every replica each round.

        Rounds run as stages of a job, each starting from the previous round's results combined by ``average_fn``. Each
        job checkpoints its final state to shared storage for the next job, so the driver collects only one state per
        epoch, regardless of the number of rounds.
        """
        return _run_rounds(self._shares_by_turn, state, train_fn, average_fn)

    @cached_property
    def _shares_by_turn(self) -> list[RDD]:
        """One ``(replica, shard)`` RDD per round. A stage cannot select partitions, so each is saved as a file."""
        sc = self.shares.rdd.context
        n_replicas = self.count

        def key_by_replica(
            partition: int, blocks: Iterator[SampleBlock]
        ) -> Iterator[tuple[int, SampleBlock]]:
            if shard_blocks := list(blocks):
                yield partition % n_replicas, SampleBlock.concatenate(shard_blocks)

        keyed_shards = self.shares.rdd.mapPartitionsWithIndex(key_by_replica)
        if len(self.turns()) == 1:
            return [keyed_shards]
        shard_dir = scratch_path(self.spark, "shares")
        keyed_shards.saveAsPickleFile(shard_dir)
        paths = [
            f"{shard_dir}/part-{partition:05d}"
            for partition in range(keyed_shards.getNumPartitions())
        ]
        return [
            sc.pickleFile(",".join(paths[round_slice]), 1)
            for round_slice in row_slices(len(paths), n_replicas)
        ]


def _checkpoint_copy(states: RDD) -> RDD:
    """Return a checkpointed copy. The original keeps its lineage, which is needed to clean up its shuffle files."""
    checkpointed = states.mapPartitions(iter).cache()
    checkpointed.checkpoint()
    checkpointed.count()
    states.cleanShuffleDependencies()
    return checkpointed.unpersist()


def _run_rounds(
    rounds: list[RDD],
    state: State,
    train_fn: Callable[[State, SampleBlock, int], Result],
    average_fn: Callable[[list[Result]], State],
) -> State:
    broadcast_state = rounds[0].context.broadcast(state)

    def train_replica(
        initial_state: State, keyed_shard: tuple[int, SampleBlock]
    ) -> tuple[int, Result]:
        replica, shard = keyed_shard
        return replica, train_fn(initial_state, shard, replica)

    def average_in_order(results: Iterator[tuple[int, Result]]) -> list[State]:
        return [
            average_fn([result for _, result in sorted(results, key=itemgetter(0))])
        ]

    def average_results(results: RDD) -> RDD:
        return results.partitionBy(1, int).mapPartitions(average_in_order)

    try:
        states = average_results(
            rounds[0].map(
                lambda keyed_shard: train_replica(broadcast_state.value, keyed_shard)
            )
        )
        for round_index, shards in enumerate(rounds[1:], start=1):
            if round_index % TURNS_PER_JOB == 0:
                states = _checkpoint_copy(states)
            states = average_results(
                states.cartesian(shards).map(lambda pair: train_replica(*pair))
            )
        [final_state] = states.collect()
        states.cleanShuffleDependencies()
        return final_state
    finally:
        broadcast_state.destroy()
