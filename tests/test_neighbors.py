"""Test nearest neighbour search and the queries that use it against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from reelsift.operators import neighbors
from reelsift.operators.cells import VoronoiCells
from reelsift.operators.neighbors import nearest_neighbors
from reelsift.queries import sampling
from tests.helpers import (
    LabelledVectors,
    assert_same_neighbors,
    to_sorted_pandas,
    brute_force_neighbors,
    get_query_plan,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tiles(monkeypatch):
    """Lower the tile size limits so that a few hundred rows span several tiles."""
    for name in ("MAX_TILE_ROWS", "MIN_TILE_QUERIES"):
        monkeypatch.setattr(neighbors, name, 64)


def make_clustered_points(n_rows):
    """Generate clusters far from the origin, on a grid to force distance ties.

    A third of the points are identical, and one point is an outlier.
    """
    rng = np.random.default_rng(0)
    points = (
        1e4 + 20 * rng.integers(0, 2, (n_rows, 3)) + rng.integers(0, 6, (n_rows, 3))
    )
    points[::3], points[1] = points[0], -1e3
    return LabelledVectors(
        np.arange(n_rows), (rng.random(n_rows) < 0.3).astype(int), points
    )


def test_exact_search_across_tiles(spark, many_tiles):
    dataset = make_clustered_points(600)
    assert_same_neighbors(
        nearest_neighbors(dataset.frame(spark), 4), brute_force_neighbors(dataset, 4)
    )


def test_exact_search_with_separate_candidate_table(spark, many_tiles):
    train, test = make_clustered_points(600).split()
    actual_df = nearest_neighbors(test.frame(spark), 5, train.frame(spark))
    assert_same_neighbors(actual_df, brute_force_neighbors(test, 5, train))


def test_exact_search_does_not_explode_rows_per_tile(spark, many_tiles, capsys):
    assert "Generate" not in get_query_plan(
        nearest_neighbors(make_clustered_points(300).frame(spark), 4), capsys
    )


@pytest.mark.parametrize(
    ("spread", "offset", "outlier"),
    [(1, 0, 1), (1, 0, 1e6), (1e-5, 1e3, 1), (1e-25, 0, 1), (1e25, 0, 1)],
)
def test_single_precision_pruning_preserves_true_neighbors(spread, offset, outlier):
    rng = np.random.default_rng(0)
    points = spread * rng.normal(size=(1500, 8)).round(1) + offset * rng.integers(
        0, 2, (1500, 1)
    )
    points[:2] *= outlier
    train, test = LabelledVectors(np.arange(1500), np.zeros(1500), points).split()
    tables = neighbors._search_slice(
        test.ids,
        test.features,
        neighbors._TileCandidates(train.ids, train.features),
        5,
        False,
    )
    actual = [
        neighbor for table in tables for neighbor in table["neighbor_id"].to_pylist()
    ]
    distances = (
        np.sqrt(neighbors.squared_norms(point - train.features)).round(9)
        for point in test.features
    )
    assert actual == [
        neighbor
        for query_distances in distances
        for neighbor in train.ids[query_distances.argsort(stable=True)[:5]]
    ]


def test_probes_additional_cells_until_min_members_is_reached():
    cells = VoronoiCells(np.array([[0.0], [10.0], [40.0]]))
    points = np.array([[4.0], [39.0]])
    assert cells.nearest(points, 1, np.array([2, 9, 9]), min_members=3).to_pylist() == [
        [0, 1],
        [2],
    ]


def test_candidate_pairs_per_row_scale_sublinearly(spark, monkeypatch):
    original_search = neighbors._CellIndex.search
    pairs_per_row = []

    def count_pairs(index, routed_df):
        pairs_per_row.append(
            np.mean(
                [
                    index.sizes[row.cells].sum()
                    for row in routed_df.select("cells").collect()
                ]
            )
        )
        return original_search(index, routed_df)

    monkeypatch.setattr(neighbors._CellIndex, "search", count_pairs)
    for n_rows in (3000, 30_000):
        nearest_neighbors(LabelledVectors.learnable(n_rows).frame(spark), 5, recall=0.9)
    assert pairs_per_row[1] < min(5 * pairs_per_row[0], 30_000 / 10)


@pytest.mark.parametrize(("n_rows", "recall"), [(1, None), (3, None), (3, 0.9)])
def test_search_with_fewer_than_k_rows(spark, n_rows, recall):
    dataset = LabelledVectors.learnable(n_rows)
    assert_same_neighbors(
        nearest_neighbors(dataset.frame(spark), 5, recall=recall),
        brute_force_neighbors(dataset, 5),
    )


def test_minority_neighbors(spark, data_dir):
    dataset = LabelledVectors.read(data_dir).scaled()
    expected = brute_force_neighbors(dataset.take(dataset.labels == 1), 4)
    assert_same_neighbors(
        sampling.minority_nearest_neighbors(spark, data_dir), expected
    )


def test_approximate_search_has_high_recall(spark, data_dir):
    dataset = LabelledVectors.read(data_dir).scaled()
    approx = to_sorted_pandas(
        sampling.approx_nearest_neighbors(spark, data_dir), "row_id", "place"
    )
    exact = pd.DataFrame(brute_force_neighbors(dataset, 5), columns=approx.columns)
    assert np.array_equal(approx[["row_id", "place"]], exact[["row_id", "place"]])
    assert (approx.row_id != approx.neighbor_id).all() and not approx.duplicated(
        ["row_id", "neighbor_id"]
    ).any()
    differences = dataset.vectors_of(approx.row_id) - dataset.vectors_of(
        approx.neighbor_id
    )
    np.testing.assert_allclose(
        approx.distance, np.linalg.norm(differences, axis=1), atol=1e-8
    )
    assert (
        approx.distance <= exact.groupby("row_id").distance.transform("max") + 1e-9
    ).mean() > 0.85
    assert approx.distance.sum() < 1.02 * exact.distance.sum()


@pytest.mark.parametrize(
    ("query", "near_share"),
    [(sampling.smote_oversample, 1), (sampling.approx_smote_oversample, 0.8)],
)
def test_smote_interpolates_between_minority_neighbors(
    spark, data_dir, query, near_share
):
    train, _ = LabelledVectors.read(data_dir).scaled().split()
    minority = train.take(train.labels == 1)
    actual = to_sorted_pandas(query(spark, data_dir), "synthetic_no")
    assert actual.synthetic_no.tolist() == list(
        range(1, len(train.ids) - 2 * len(minority.ids) + 1)
    )
    assert (actual.label == 1).all() and actual.gap.between(
        0, 1, inclusive="left"
    ).all()

    parent_vectors = minority.vectors_of(actual.parent_id)
    neighbor_vectors = minority.vectors_of(actual.neighbor_id)
    interpolated = parent_vectors + actual.gap.to_numpy()[:, None] * (
        neighbor_vectors - parent_vectors
    )
    np.testing.assert_allclose(np.stack(actual.features), interpolated, atol=1e-9)
    exact_pairs = {
        (row_id, neighbor)
        for row_id, _, neighbor, _ in brute_force_neighbors(minority, 4)
    }
    assert (
        np.mean(
            [pair in exact_pairs for pair in zip(actual.parent_id, actual.neighbor_id)]
        )
        >= near_share
    )


def test_training_variants_apply_scaling_then_smote_then_pca(spark, odd_dir):
    dataset = LabelledVectors.read(odd_dir).scaled()
    samples = to_sorted_pandas(
        sampling.prepare_training_variants(spark, odd_dir),
        "variant",
        "synthetic",
        "sample_no",
    )
    base, smote, projected = (
        rows.reset_index(drop=True) for _, rows in samples.groupby("variant")
    )
    assert np.array_equal(base.sample_no, dataset.ids) and np.array_equal(
        base.split == "test", dataset.ids % 5 == 0
    )
    for originals in (base, smote[~smote.synthetic]):
        np.testing.assert_allclose(
            np.stack(originals.features), dataset.features, atol=1e-9
        )
    is_train = smote.split == "train"
    assert smote.label[is_train].mean() == 0.5 and smote.parent_id.notna().equals(
        smote.synthetic
    )
    assert (
        smote.parent_id.dropna()
        .isin(base.query("split == 'train' and label == 1").sample_no)
        .all()
    )

    assert projected.iloc[:, 1:-1].equals(smote.iloc[:, 1:-1])
    variances = np.linalg.eigvalsh(np.cov(np.stack(smote.features[is_train]).T))[::-1]
    retained_variances = variances[
        : 1 + (np.cumsum(variances) < 0.95 * variances.sum()).sum()
    ]
    np.testing.assert_allclose(
        np.cov(np.stack(projected.features[is_train]).T),
        np.diag(retained_variances),
        atol=1e-8,
    )
