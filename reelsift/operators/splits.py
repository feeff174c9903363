"""Seeded shuffles, splits, subsets and folds. All depend on row ids and a seed, never on the partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.draws import SEED, md5_bucket, random_bits
from reelsift.operators.random_order import RandomOrder
from reelsift.sources.samples import TEST, TRAIN

TEST_PERCENT = 20
N_FOLDS = 3


def split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def modulo_split(id_col: str = "row_id") -> Column:
    """Return ``test`` for ids divisible by 5, else ``train``. Sufficient for a table already in random order."""
    return split_name(F.col(id_col) % 5 == 0)


def hash_split(
    id_col: str, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> Column:
    """Assign about ``test_percent`` of the ids to ``test``. Assignments stay stable as the table grows."""
    return split_name(md5_bucket(F.col(id_col), seed) < test_percent)


def with_exact_split(
    df: DataFrame, id_col: str, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split``, which is ``test`` for a random ``test_percent`` of the rows, rounded up."""
    order = RandomOrder.of(df, random_bits(id_col, "holdout", seed))
    [is_test] = order.among_first([math.ceil(order.size() * test_percent / 100)])
    return df.withColumn("split", split_name(is_test))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, without the ``split`` column."""
    return df.where(F.col("split") == TRAIN).drop("split"), df.where(
        F.col("split") == TEST
    ).drop("split")


def shuffle_order(id_col: str, seed: int = SEED) -> list[Column]:
    """Return sort keys for a reproducible random order."""
    return [random_bits(id_col, "shuffle", seed), F.col(id_col)]


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label``: ``is_spoiler`` as 0 or 1."""
    return df.withColumn("label", F.col("is_spoiler").cast("int"))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``is_spoiler`` and add ``label``."""
    return with_label(df.where(F.col("is_spoiler").isNotNull()))


def count_by_class(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    )


def lookup_by_label(values: tuple) -> Column:
    """Return ``values[label]`` for each row."""
    return F.when(F.col("label") == 0, F.lit(values[0])).otherwise(F.lit(values[1]))


def compute_class_weights(sizes: tuple[int, int]) -> tuple[float | None, ...]:
    """Return per-class row weights that give each class the same total weight, or None for an empty class."""
    n_classes = sum(size > 0 for size in sizes)
    return tuple(sum(sizes) / (n_classes * size) if size else None for size in sizes)


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``weight``, such that both classes have equal total weight and the weights sum to the row count."""
    return df.withColumn(
        "weight",
        lookup_by_label(compute_class_weights(count_by_class(df))).cast("double"),
    )


def class_counts_by_split(df: DataFrame) -> DataFrame:
    """Return ``(split, label, n, share)`` per split and for ``all``, where ``share`` is the fraction of that split."""
    counts = df.groupBy("split", "label").count()
    exploded_counts = counts.withColumn(
        "split", F.explode(F.array("split", F.lit("all")))
    )
    totals = exploded_counts.groupBy("split", "label").agg(F.sum("count").alias("n"))
    return totals.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("split"))
    )


@dataclass(frozen=True)
class StratifiedOrder:
    """Labelled rows in random order within their class.

    A single ordering yields nested stratified subsets of any size, and their folds.
    """

    order: RandomOrder

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str = "row_id", seed: int = SEED
    ) -> StratifiedOrder:
        return cls(
            RandomOrder.of(df, random_bits(id_col, "stratify", seed), F.col("label"))
        )

    @property
    def rows(self) -> DataFrame:
        return self.order.rows

    @property
    def n_rows(self) -> int:
        return self.order.size(0) + self.order.size(1)

    def is_selected(self, size: int) -> Column:
        """Return a predicate that selects exactly ``size`` rows, preserving the class proportions."""
        return self._fold_numbers(1, size).isNotNull()

    def folds(self, n_folds: int = N_FOLDS, size: int | None = None) -> DataFrame:
        """Return a subset of ``size`` rows (all by default), each assigned to an evenly sized, stratified ``fold``."""
        with_folds = self.rows.withColumn(
            "fold", self._fold_numbers(n_folds, self.n_rows if size is None else size)
        )
        return with_folds.where(F.col("fold").isNotNull())

    def _fold_numbers(self, n_folds: int, size: int) -> Column:
        """Return each row's fold, or null outside the subset. Fold sizes match a round-robin over each class in turn."""
        n_positives = (
            (2 * size * self.order.size(1) + self.n_rows) // (2 * self.n_rows)
            if size
            else 0
        )
        negative_counts = [
            len(range(fold, size - n_positives, n_folds)) for fold in range(n_folds)
        ]
        positive_counts = [
            len(range(fold, size, n_folds)) - negative_counts[fold]
            for fold in range(n_folds)
        ]
        # Segments in order: the class 0 folds, the unselected class 0 rows, then the class 1 folds.
        boundaries = [
            *accumulate(negative_counts),
            *accumulate(positive_counts, initial=self.order.size(0)),
        ]
        fold_ids = [*range(n_folds), None, *range(n_folds)]
        fold = F.lit(None).cast("int")
        for is_before_boundary, fold_id in reversed(
            list(zip(self.order.among_first(boundaries), fold_ids))
        ):
            fold = F.when(is_before_boundary, fold_id).otherwise(fold)
        return fold
