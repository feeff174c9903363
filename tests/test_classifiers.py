"""Test each classifier on small synthetic datasets against the objective it minimises."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from reelsift.models.adaboost import DecisionStump
from reelsift.models.binning import histograms
from reelsift.models.boosting import DEPTHWISE, LEAFWISE, SHALLOW, fit_boosted_trees
from reelsift.models.catalog import TRAINERS, ModelStore, fit_classifier
from reelsift.models.training_set import TrainingSet
from reelsift.models.trees import BoostingSettings, TreeBuilder, TreeStack, leaf_indices
from reelsift.operators import blocks
from reelsift.operators.splits import with_balanced_weights
from reelsift.session import map_concurrently
from tests.helpers import LabelledVectors, to_sorted_pandas
from tests.plain_boosting import compute_reference_margins

FEWER_TREES = {
    "depthwise_boosting": {
        "settings": replace(DEPTHWISE, n_trees=10, row_share=0.7, feature_share=0.7)
    },
    "leafwise_boosting": {"settings": replace(LEAFWISE, n_trees=15)},
    "gradient_boosting": {"settings": replace(SHALLOW, n_trees=15)},
    "adaboost": {"n_rounds": 15},
    "random_forest": {"n_trees": 10},
}


def fit_small_classifier(name, train_df):
    return fit_classifier(name, train_df, **FEWER_TREES.get(name, {}))


@pytest.mark.parametrize("name", TRAINERS)
def test_loaded_model_is_accurate_and_matches_refitted_model(spark, tmp_path, name):
    train_df, test_df = (
        split.frame(spark) for split in LabelledVectors.learnable(600).split()
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(fit_small_classifier(name, train_df), "base", name)
    scored = to_sorted_pandas(
        store.load("base", name).transform(test_df).drop("features"), "row_id"
    )
    assert len(scored) == 120 and (scored.prediction == scored.label).mean() > 0.8

    refitted = fit_small_classifier(
        name, train_df.orderBy(F.desc("row_id")).repartition(3)
    )
    assert to_sorted_pandas(
        refitted.transform(test_df.repartition(5)).drop("features"), "row_id"
    ).equals(scored)


@pytest.mark.parametrize(("label", "n_rows"), [(0, 30), (1, 1)])
@pytest.mark.parametrize("name", TRAINERS)
def test_single_class_model_always_predicts_that_class(spark, name, label, n_rows):
    train = LabelledVectors.learnable(n_rows)._replace(labels=np.full(n_rows, label))
    scored = fit_small_classifier(name, train.frame(spark)).transform(
        LabelledVectors.learnable(20, seed=1).frame(spark)
    )
    assert [row.prediction for row in scored.collect()] == [label] * 20


def test_concurrent_fits_share_cache_until_released(spark):
    with TrainingSet(LabelledVectors.learnable(50).frame(spark)) as train:
        first, second = map_concurrently(spark, train.binned, [8, 8])
        assert (
            first is second
            and first.blocks.rdd.isCheckpointed()
            and not first.blocks.rdd.isLocallyCheckpointed()
        )
    assert not first.blocks.rdd.is_cached and not train.blocks().rdd.is_cached


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="empty table"):
        fit_classifier(
            "logistic_regression", LabelledVectors.learnable(3).frame(spark).limit(0)
        )


def test_weighted_logistic_regression_matches_spark_ml(spark):
    train_df = with_balanced_weights(LabelledVectors.learnable(300).frame(spark))
    model = fit_classifier("logistic_regression", train_df)
    estimator = LogisticRegression(
        regParam=1 / 300, standardization=False, weightCol="weight", tol=1e-10
    )
    expected = estimator.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    np.testing.assert_allclose(model.coefficients, expected.coefficients, atol=1e-3)
    assert (
        model.intercept == pytest.approx(expected.intercept, abs=1e-3)
        and model.importances()[-1] == 0
    )


def test_linear_svc_minimises_squared_hinge_objective(spark):
    dataset = LabelledVectors.learnable(300)
    model = fit_classifier("linear_svc", dataset.frame(spark))

    def objective(parameters):
        margins = (2 * dataset.labels - 1) * (
            dataset.features @ parameters[:-1] + parameters[-1]
        )
        return (np.maximum(1 - margins, 0) ** 2).sum() + (
            parameters[:-1] ** 2
        ).sum() / 2

    optimum = np.append(model.coefficients, model.intercept)
    assert all(
        objective(optimum + delta) > objective(optimum)
        for delta in 1e-3 * np.vstack([np.eye(7), -np.eye(7)])
    )


def test_decision_tree_leaf_probability_equals_positive_rate(spark):
    dataset = LabelledVectors(
        np.arange(12),
        np.array([0, 0, 0, 0, 1, 0, 0, 0, 1, 1, 1, 0]),
        np.arange(12.0)[:, None] // 4,
    )
    scored = to_sorted_pandas(
        fit_classifier("decision_tree", dataset.frame(spark)).transform(
            dataset.frame(spark)
        ),
        "row_id",
    )
    assert scored.probability.tolist() == [0] * 4 + [0.25] * 4 + [0.75] * 4


def test_decision_tree_finds_threshold_between_adjacent_values(spark):
    dataset = LabelledVectors(
        np.arange(2000),
        (np.arange(2000) >= 1980).astype(int),
        np.arange(2000.0)[:, None],
    )
    nodes = fit_classifier("decision_tree", dataset.frame(spark)).nodes
    assert nodes["cut"][0] == 1979.5 and nodes["value"].tolist() == [0.01, 0, 1]


def test_decision_tree_splits_minimise_gini_and_leaves_are_pure(spark):
    dataset = LabelledVectors.learnable(600)
    dataset.features[:, 0] = np.exp(8 * dataset.features[:, 0])
    nodes = fit_classifier("decision_tree", dataset.frame(spark)).nodes
    stack = [(0, dataset)]
    while stack:
        node_id, samples = stack.pop()
        if nodes["left"][node_id] == node_id:
            assert set(samples.labels) == {nodes["value"][node_id]}
            continue
        left_mask = (
            samples.features[:, nodes["feature"][node_id]] <= nodes["cut"][node_id]
        )
        weights = np.ones(len(samples.ids))
        assert (
            compute_split_gini(left_mask, samples.labels, weights)
            <= compute_min_gini(samples, weights) + 0.001
        )
        stack += [
            (nodes["left"][node_id], samples.take(left_mask)),
            (nodes["left"][node_id] + 1, samples.take(~left_mask)),
        ]


def compute_split_gini(left_mask, labels, weights):
    class_weights = (
        np.bincount(labels[mask], weights[mask], 2) for mask in (left_mask, ~left_mask)
    )
    return (
        2
        * sum(totals.prod() / totals.sum() for totals in class_weights)
        / weights.sum()
    )


def compute_min_gini(dataset, weights):
    """Return the minimum weighted Gini impurity over all features and thresholds."""
    min_gini = np.inf
    for values in dataset.features.T:
        order = values.argsort()
        sorted_weights = np.eye(2)[dataset.labels[order]] * weights[order, None]
        class_weights = (
            sorted_weights.cumsum(axis=0)[:-1],
            sorted_weights[::-1].cumsum(axis=0)[-2::-1],
        )
        impurities = (
            sum(
                2 * totals.prod(axis=1) / totals.sum(axis=1) for totals in class_weights
            )
            / weights.sum()
        )
        min_gini = impurities[np.diff(values[order]) > 0].min(initial=min_gini)
    return min_gini


def test_bins_across_blocks_are_balanced_and_match_bin_edges(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 300)
    dataset = LabelledVectors.learnable(2000)
    dataset.features[:, 0] = np.exp(np.linspace(0, 5, 2000))
    with TrainingSet(dataset.frame(spark)) as train:
        binned = train.binned(8)
        block = blocks.SampleBlock.concatenate(binned.blocks.rdd.collect())
    assert np.array_equal(
        block.features,
        (dataset.vectors_of(block.ids)[:, :, None] > binned.cuts).sum(axis=2),
    )
    assert np.bincount(block.features[:, 0]).max() < 1.3 * 2000 / 8


def test_histograms_sum_by_group_feature_and_bin():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 4, (7, 9000))
    groups = rng.integers(0, 3, 9000)
    stats = rng.random((2, 9000))
    expected = np.einsum("ar,rg,frb->agfb", stats, np.eye(3)[groups], np.eye(4)[bins])
    np.testing.assert_allclose(histograms(bins, groups, stats, 3, 4), expected)


def make_low_cardinality_rows(n_rows):
    """Generate rows with few enough distinct values that binning preserves every candidate split."""
    dataset = LabelledVectors.learnable(n_rows)
    return dataset._replace(features=np.clip(dataset.features.round(), -1, 1))


def enumerate_splits(features):
    return [
        features[:, index] <= threshold
        for index, values in enumerate(features.T)
        for threshold in np.unique(values)[:-1]
    ]


def test_boosted_stumps_take_optimal_newton_steps(spark):
    dataset = make_low_cardinality_rows(400)
    stump_settings = BoostingSettings(n_trees=20, learning_rate=0.5, max_depth=1)
    model = fit_classifier(
        "gradient_boosting", dataset.frame(spark), settings=stump_settings
    )
    margins = np.full(400, model.base_margin)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = dataset.labels - probabilities, probabilities * (
            1 - probabilities
        )
        steps = [
            sum(
                mask * residuals[mask].sum() / (hessians[mask].sum() + 1)
                for mask in (left_mask, ~left_mask)
            )
            for left_mask in enumerate_splits(dataset.features)
        ]
        margins += 0.5 * max(steps, key=residuals.dot)
    scored = to_sorted_pandas(model.transform(dataset.frame(spark)), "row_id")
    np.testing.assert_allclose(
        scored.probability, 1 / (1 + np.exp(-margins)), atol=1e-5
    )


def test_deep_trees_match_sequential_reference_booster(spark):
    dataset = LabelledVectors.learnable(500)
    settings = replace(SHALLOW, n_trees=40, max_bins=16)
    with TrainingSet(dataset.frame(spark)) as train:
        model = fit_boosted_trees(train, settings)
        bin_edges = train.binned(16).cuts
    margins = compute_reference_margins(
        dataset, np.ones(500, bool), bin_edges, settings
    )
    scored = to_sorted_pandas(model.transform(dataset.frame(spark)), "row_id")
    np.testing.assert_allclose(
        scored.probability, 1 / (1 + np.exp(-margins)), atol=1e-6
    )


@pytest.mark.parametrize(("n_odd_rows", "n_nodes"), [(17, 1), (20, 3)])
def test_min_leaf_size_is_enforced_with_large_row_counts(n_odd_rows, n_nodes):
    counts = np.array([300_000_000, n_odd_rows])
    stats = np.array([counts * [0, -0.5], counts / 4, counts])
    tree = TreeBuilder(np.array([0]), LEAFWISE)
    tree.grow(histograms(np.array([[0, 1]]), np.zeros(2, int), stats, 1, 2))
    assert len(tree.nodes) == n_nodes


def grow_tree_on_random_gradients(settings, seed):
    """Grow a tree on random gradients and return the binned rows, tree nodes and number of growth steps."""
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 8, (9000, 4))
    stats = np.array([rng.normal(size=9000), np.ones(9000)])
    tree = TreeBuilder(np.arange(4), settings)
    n_steps = 0
    while len(tree.frontier):
        tree.grow(
            histograms(
                bins.T, leaf_indices(tree.nodes, bins), stats, len(tree.nodes), 8
            )[:, tree.frontier]
        )
        n_steps += 1
    return bins, tree.nodes, n_steps


def test_no_histograms_are_computed_after_reaching_max_leaves():
    _, nodes, n_steps = grow_tree_on_random_gradients(BoostingSettings(max_leaves=5), 0)
    assert (len(nodes), n_steps) == (9, 3)


def test_tree_stack_exactly_matches_sequential_sum():
    (bins, *_), trees, _ = zip(
        *(
            grow_tree_on_random_gradients(BoostingSettings(max_depth=depth), depth)
            for depth in (4, 1, 6, 2)
        )
    )
    expected = sum((tree["value"][leaf_indices(tree, bins)] for tree in trees), 0.3)
    assert np.array_equal(
        TreeStack().plus(trees[:1]).plus(trees[1:]).add_values(0.3, bins), expected
    )
    assert TreeStack().add_values(0.3, bins[:2]).tolist() == [0.3, 0.3]
    assert TreeStack().plus(trees).add_values(0.3, bins[:0]).tolist() == []


def get_tree_depth(tree, node=0):
    left = tree["left"][node]
    return (
        0
        if left == node
        else 1 + max(get_tree_depth(tree, left), get_tree_depth(tree, left + 1))
    )


def test_boosted_trees_respect_leaf_and_depth_limits(spark):
    dataset = LabelledVectors.learnable(800)
    with TrainingSet(dataset.frame(spark)) as train:
        leafwise_model = fit_boosted_trees(
            train, replace(LEAFWISE, n_trees=5, max_leaves=11)
        )
        depthwise_model = fit_boosted_trees(
            train, replace(DEPTHWISE, n_trees=5, max_depth=3)
        )
    for tree in leafwise_model.trees():
        _, leaf_sizes = np.unique(
            leaf_indices(tree, dataset.features), return_counts=True
        )
        assert len(leaf_sizes) == 11 and leaf_sizes.min() >= 20

    assert [get_tree_depth(tree) for tree in depthwise_model.trees()] == [3] * 5
    importances = depthwise_model.importances()
    assert (
        importances.sum() == pytest.approx(1)
        and importances.argmax() == 0
        and importances[-1] == 0
    )


def test_boosting_settings_require_max_depth_or_max_leaves():
    with pytest.raises(ValueError, match="max_depth or max_leaves"):
        BoostingSettings()


def test_adaboost_stumps_minimise_impurity_on_reweighted_rows(spark):
    dataset = make_low_cardinality_rows(400)
    weights = np.full(400, 1 / 400)
    stumps = [
        DecisionStump(**rule)
        for rule in fit_classifier("adaboost", dataset.frame(spark), n_rounds=12).rules
    ]
    assert len(stumps) == 12

    def compute_impurity(left_mask):
        class_weights = (
            np.bincount(dataset.labels[mask], weights[mask], 2)
            for mask in (left_mask, ~left_mask)
        )
        return sum(totals.prod() / totals.sum() for totals in class_weights)

    for stump in stumps:
        left_mask = dataset.features[:, stump.feature_index] <= stump.threshold
        assert compute_impurity(left_mask) == pytest.approx(
            min(map(compute_impurity, enumerate_splits(dataset.features)))
        )
        misclassified = (
            np.where(left_mask, stump.low_class, stump.high_class) != dataset.labels
        )
        error = weights[misclassified].sum() / weights.sum()
        assert (stump.weighted_error, stump.alpha) == pytest.approx(
            (error, np.log((1 - error) / error))
        )
        weights[misclassified] *= np.exp(stump.alpha)


@pytest.mark.parametrize(("n_flipped", "n_rounds"), [(0, 1), (3, 50)])
def test_adaboost_minimises_gini_on_continuous_features_in_every_round(
    spark, n_flipped, n_rounds
):
    features = np.random.default_rng(0).normal(size=(4000, 6))
    weights = np.ones(4000)
    dataset = LabelledVectors(
        np.arange(4000),
        ((features[:, 3] > 0.5) ^ (np.arange(4000) < n_flipped)).astype(int),
        features,
    )
    stumps = [
        DecisionStump(**rule)
        for rule in fit_classifier("adaboost", dataset.frame(spark)).rules
    ]
    assert len(stumps) == n_rounds
    for stump in stumps:
        left_mask = features[:, stump.feature_index] <= stump.threshold
        assert (
            compute_split_gini(left_mask, dataset.labels, weights)
            <= compute_min_gini(dataset, weights) + 0.001
        )
        weights[
            np.where(left_mask, stump.low_class, stump.high_class) != dataset.labels
        ] *= np.exp(stump.alpha)


@pytest.mark.parametrize(
    ("labels", "errors_and_votes"), [([0, 0, 1, 1], [(0, 1)]), ([0, 1, 0, 1], [])]
)
def test_adaboost_stops_early_on_perfect_or_chance_level_stump(
    spark, labels, errors_and_votes
):
    dataset = LabelledVectors(
        np.arange(4), np.array(labels), np.array([[1.0], [1.0], [2.0], [2.0]])
    )
    rounds_df = fit_classifier("adaboost", dataset.frame(spark)).rounds(spark)
    assert [
        (row.weighted_error, row.alpha) for row in rounds_df.collect()
    ] == errors_and_votes
