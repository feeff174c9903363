"""Check that large intermediate results stay on the executors, even for small synthetic inputs."""

import os

from reelsift.operators import blocks
from reelsift.session import ship_package


def test_large_partial_results_are_finalized_on_executor_with_only_two_partitions(
    spark,
):
    ship_package(spark)
    row_blocks = blocks.RowBlocks(spark.sparkContext.parallelize([1, 1], 2), 2)
    total, finalizer_pid = row_blocks.reduce(
        int, blocks.add_results, 8 << 20, lambda total: (total, os.getpid())
    )
    assert total == 2 and finalizer_pid != os.getpid()
