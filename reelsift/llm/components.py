"""Connected components using joins and partial min aggregation, so no task has to hold an entire component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.operators.joins import broadcast_if_small
from reelsift.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the two-column edge list ``pairs``.

    The root is the smallest node in a component. Every node takes its smallest neighbour as its parent. Edges to
    parents are then redirected to grandparents, and all other edges to the parents of both endpoints (Liu and Tarjan,
    2019). Path lengths halve in each iteration until every component is a star graph.
    """
    edges = _materialize_edges(
        pairs.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while not edges.where("moved").isEmpty():
        parents = broadcast_if_small(
            materialize(edges.groupBy("high").agg(F.min("low")))
        )
        with_parents = edges.join(parents.toDF("high", "high_parent"), "high")
        with_parents = with_parents.join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        src = F.when(F.col("low") == F.col("high_parent"), F.col("high")).otherwise(
            F.col("high_parent")
        )
        dst = F.coalesce("low_parent", "low")
        changed = (src != F.col("high")) | (dst != F.col("low"))
        edges = _materialize_edges(
            with_parents.select(
                src.alias("one"), dst.alias("other"), changed.alias("moved")
            )
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return materialize(
        edges.where("one != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
