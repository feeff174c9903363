"""Row indices and running totals over a global ordering, without a single-partition window.

Rows are range-partitioned and counted within each partition; only one total per partition is collected. Range
boundaries come from a random sample, so the partitions are materialised before anything is read from them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.vectors import array_literal
from reelsift.operators.joins import broadcast_if_small
from reelsift.session import materialize

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's 0-based index when sorted by ``order_by``, which must have no ties."""
    local_index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    sorted_df = materialize(
        _range_partition_and_sort(df, order_by).withColumn(output_col, local_index)
    )
    return sorted_df.withColumn(
        output_col, F.col(output_col) + _partition_offset(sorted_df, F.lit(1))
    ).drop("_range")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of the integer column ``value_col``, ordered by ``order_by``."""
    sorted_df = materialize(_range_partition_and_sort(df, order_by))
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    return sorted_df.withColumn(
        output_col, local_total + _partition_offset(sorted_df, F.col(value_col))
    ).drop("_range")


def with_group_running_totals(
    df: DataFrame, group_col: str, order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the per-group running total ``<col>_so_far`` and group total ``<col>_in_all`` for each of ``value_cols``.

    A large group spans many range partitions, and only their subtotals are shared between them.
    """
    sorted_df = materialize(_range_partition_and_sort(df, [group_col, order_by]))
    group_window = Window.partitionBy(group_col)
    running_window = Window.partitionBy(group_col).orderBy("_range")
    offsets = (
        (F.sum(F.sum(name)).over(running_window) - F.sum(name)).alias(f"{name}_so_far")
        for name in value_cols
    )
    group_totals = (
        F.sum(F.sum(name)).over(group_window).alias(f"{name}_in_all")
        for name in value_cols
    )
    totals = broadcast_if_small(
        materialize(sorted_df.groupBy(group_col, "_range").agg(*offsets, *group_totals))
    )
    local_window = Window.partitionBy(group_col, "_range").orderBy(order_by)
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(local_window)
        for name in value_cols
    }
    return (
        sorted_df.join(totals, [group_col, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def first_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Compute ``orderBy(...).limit(n)`` for an ``n`` in the thousands, too many for one task to fetch per partition.

    Each task selects its local top ``n`` rows, and the results are merged in two stages.
    """
    local_top_n = df.sortWithinPartitions(*order_by).where(
        F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK) < n
    )
    n_partitions = math.isqrt(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        local_top_n.repartition(n_partitions, *df.columns).orderBy(*order_by).limit(n)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )


def _partition_offset(sorted_df: DataFrame, value: Column) -> Column:
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return array_literal(list(offsets), "bigint")[F.col("_range")]
