"""Tests for collected result sizes and memory usage when fitting models on synthetic data."""

import pickle
import tracemalloc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from reelsift.functions.vectors import from_matrix
from reelsift.models import binning, boosting, decision_tree, replicas
from reelsift.models.boosting import DEPTHWISE, LEAFWISE, FitSpec, boost
from reelsift.models.catalog import fit_classifier
from reelsift.models.networks import SHORT_SCHEDULE, network_data, train_network
from reelsift.models.training_set import TrainingSet
from reelsift.operators import blocks, neighbors
from reelsift.operators.splits import StratifiedOrder
from reelsift.session import get_shared_dir
from reelsift.sources import files
from tests.helpers import LabelledVectors
from tests.test_classifiers import get_tree_depth, compute_split_gini, compute_min_gini
from tests.test_networks import SMALL_NETWORK_SETTINGS


@pytest.fixture
def fetched(monkeypatch):
    """Record the serialized size in bytes of each ``RDD.collect`` result."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


def test_wide_tree_is_grown_as_subtrees_with_minimum_gini_splits(
    spark, monkeypatch, fetched
):
    monkeypatch.setattr(decision_tree, "WIDE_LEVEL", 1)
    monkeypatch.setattr(decision_tree, "BRANCH_ROWS", 350)
    rows = LabelledVectors.learnable(600)
    rows.labels[::7] ^= 1
    nodes = fit_classifier("decision_tree", rows.frame(spark), max_depth=12).nodes
    stack = [(0, 0, rows)]
    assert get_tree_depth(nodes) == 12 and sum(size > 40_000 for size in fetched) < 12
    while stack:
        node_id, depth, node_rows = stack.pop()
        assert nodes["value"][node_id] == node_rows.labels.mean()
        if (left_id := nodes["left"][node_id]) == node_id:
            assert depth == 12 or len(set(node_rows.labels)) == 1
            continue
        left_mask = (
            node_rows.features[:, nodes["feature"][node_id]] <= nodes["cut"][node_id]
        )
        weights = np.ones(len(node_rows.ids))
        assert (
            compute_split_gini(left_mask, node_rows.labels, weights)
            <= compute_min_gini(node_rows, weights) + 0.001
        )
        stack += [
            (left_id, depth + 1, node_rows.take(left_mask)),
            (left_id + 1, depth + 1, node_rows.take(~left_mask)),
        ]


def test_adaboost_collects_splits_instead_of_histograms(spark, monkeypatch, fetched):
    monkeypatch.setattr(blocks, "partition_count", lambda n_rows: 4)
    train_df = LabelledVectors.learnable(300).frame(spark)
    expected = fit_classifier("adaboost", train_df, n_rounds=2)
    fetched.clear()
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 100)
    assert (
        fit_classifier("adaboost", train_df, n_rounds=2) == expected
        and max(fetched) < 10_000
    )


def test_boosting_grows_identical_trees_without_collecting_histograms(
    spark, monkeypatch, fetched
):
    monkeypatch.setattr(blocks, "partition_count", lambda n_rows: 4)
    monkeypatch.setattr(binning, "HISTOGRAM_PARTITIONS", 3)
    subsample_settings = replace(
        DEPTHWISE, n_trees=3, max_depth=2, row_share=0.7, feature_share=0.7
    )
    fit_specs = [
        FitSpec(replace(LEAFWISE, n_trees=2, max_leaves=8)),
        FitSpec(subsample_settings),
    ]
    with TrainingSet(LabelledVectors.learnable(500).frame(spark)) as training_set:
        binned_rows = training_set.binned(32)
        assert (
            binned_rows.blocks.rdd.getNumPartitions() == 3
            and binned_rows.blocks.sum(blocks.SampleBlock.class_weights).sum() == 500
        )
        expected_models = boost(binned_rows, fit_specs)
        fetched.clear()
        monkeypatch.setattr(boosting, "MAX_ROWS_WITHOUT_SHUFFLE", 0)
        for actual, expected in zip(
            boost(binned_rows, fit_specs), expected_models, strict=True
        ):
            assert np.array_equal(
                np.concatenate(actual.trees), np.concatenate(expected.trees)
            )
    assert max(fetched) < 3000


def test_collecting_once_per_epoch_produces_identical_weights(
    spark, monkeypatch, fetched
):
    monkeypatch.setattr(replicas, "ROWS_BETWEEN_AVERAGINGS", 40)
    with network_data(
        *(
            split.frame(spark)
            for split in LabelledVectors.learnable(600).scaled().split()
        )
    ) as data:
        fetched.clear()
        epoch, model = next(train_network(data, SMALL_NETWORK_SETTINGS, SHORT_SCHEDULE))
        assert (
            len(data.fitting.turns()) == 3
            and sum(size > model.parameters.nbytes for size in fetched) == 1
        )
        monkeypatch.setattr(replicas, "TURNS_PER_JOB", 1)
        expected_epoch, expected_model = next(
            train_network(data, SMALL_NETWORK_SETTINGS, SHORT_SCHEDULE)
        )
    assert epoch == expected_epoch and np.array_equal(
        model.parameters, expected_model.parameters
    )


def test_multi_job_epoch_collects_weights_once(spark, monkeypatch, fetched):
    monkeypatch.setattr(replicas, "ROWS_BETWEEN_AVERAGINGS", 24)
    monkeypatch.setattr(replicas, "TURNS_PER_JOB", 2)
    with network_data(
        *(
            split.frame(spark)
            for split in LabelledVectors.learnable(600).scaled().split()
        )
    ) as data:
        fetched.clear()
        _, model = next(train_network(data, SMALL_NETWORK_SETTINGS, SHORT_SCHEDULE))
        assert (
            len(data.fitting.turns()) == 5
            and sum(size > model.parameters.nbytes for size in fetched) == 1
        )


def test_task_fan_in_is_bounded_for_large_partial_results(spark):
    row_blocks = blocks.RowBlocks(spark.sparkContext.parallelize([1] * 16, 16), 16)
    partial_sums = row_blocks.partial_results(
        int, blocks.add_results, result_bytes=5000 * 160 * 8
    ).collect()
    assert sum(partial_sums) == 16 and max(partial_sums) <= 10


def test_tile_search_does_not_copy_all_queries_at_once():
    ids = np.arange(40_000)
    points = np.random.default_rng(0).normal(size=(40_000, 50))
    tile = pa.table(
        {"is_query": ids >= 20, "row_id": ids, "features": from_matrix(points)}
    )
    tracemalloc.start()
    try:
        actual = neighbors._search_tile(tile, 1, False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_ids = (
        np.square(points[:20]).sum(axis=1) - 2 * points[20:] @ points[:20].T
    ).argmin(axis=1)
    assert (
        actual["neighbor_id"].to_pylist() == expected_ids.tolist()
        and peak_bytes < points.nbytes / 2
    )
