"""Tests that shuffles, splits, subsets and folds are exactly sized, random, and independent of partitioning."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelsift.operators.splits import StratifiedOrder, with_exact_split
from reelsift.queries import cleaning, sampling
from reelsift.sources.tables import read_table
from tests.helpers import LabelledVectors, to_sorted_pandas, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_all_rows(df, data_dir):
    result = to_sorted_pandas(df, "row_id")
    matrix = LabelledVectors.read(data_dir)
    assert np.array_equal(result.row_id, matrix.ids) and np.array_equal(
        result.label, matrix.labels
    )
    return result


def test_shuffle_produces_random_permutation(spark, medium_dir):
    shuffled = to_sorted_pandas(
        cleaning.shuffle_reviews(spark, medium_dir), "review_id"
    )
    reviews = to_sorted_pandas(
        read_table(spark, medium_dir, "reviews").select("review_id", "movie_id"),
        "review_id",
    )
    assert shuffled[["review_id", "movie_id"]].equals(reviews)
    assert sorted(shuffled.shuffled_index) == list(range(len(reviews)))
    assert abs(np.corrcoef(shuffled.index, shuffled.shuffled_index)[0, 1]) < 0.1
    assert (
        0.45
        < (np.diff(shuffled.sort_values("shuffled_index").review_id) > 0).mean()
        < 0.55
    )


def test_holdout_is_exactly_twenty_percent(spark, data_dir):
    is_test = (
        collect_all_rows(sampling.random_holdout_split(spark, data_dir), data_dir).split
        == "test"
    )
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert abs(
        is_test[: len(is_test) // 2].sum() - is_test.sum() / 2
    ) < 1.5 * math.sqrt(is_test.sum())


def test_tuning_subset_preserves_class_proportions(spark, data_dir):
    rows = collect_all_rows(
        sampling.stratified_tuning_subset(spark, data_dir), data_dir
    )
    assert rows.selected.sum() == len(rows) // 10
    assert (
        abs(rows[rows.selected].label.sum() - len(rows) // 10 * rows.label.mean()) < 1
    )


def test_folds_are_balanced_by_size_and_class(spark, data_dir):
    rows = collect_all_rows(sampling.stratified_folds(spark, data_dir), data_dir)
    counts = pd.crosstab(rows.label, rows.fold)
    assert list(counts.columns) == [0, 1, 2]
    assert np.ptp(counts.to_numpy(), axis=1).max() <= 1 and np.ptp(counts.sum()) <= 1
    assert abs(
        (rows.groupby("label").fold.diff() == 0).mean() - 1 / 3
    ) < 1.5 / math.sqrt(len(rows))


@pytest.mark.parametrize(
    "deal",
    [
        lambda df, seed: with_exact_split(df, "row_id", seed=seed),
        lambda df, seed: StratifiedOrder.of(df, seed=seed).folds(size=100),
    ],
    ids=["holdout", "folds"],
)
def test_split_depends_on_seed_not_row_order_or_partitioning(spark, as_if_large, deal):
    df = spark.range(301).select(
        F.col("id").alias("row_id"), (F.col("id") % 4 == 0).cast("int").alias("label")
    )
    baseline = collect_sorted_rows(deal(df, 1))
    assert (
        collect_sorted_rows(deal(df.orderBy(F.desc("row_id")).repartition(3), 1))
        == baseline
    )
    assert collect_sorted_rows(deal(df, 2)) != baseline


def test_stratified_subsets_are_nested(spark):
    order = StratifiedOrder.of(LabelledVectors.learnable(200).frame(spark))
    small_subset, large_subset = (
        {row.row_id for row in order.rows.where(order.is_selected(size)).collect()}
        for size in (12, 36)
    )
    assert (len(small_subset), len(large_subset)) == (
        12,
        36,
    ) and small_subset < large_subset
