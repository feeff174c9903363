"""Test SVD and PCA against NumPy's exact decompositions."""

import numpy as np
import pandas as pd
import pytest

from reelsift.functions.text import term_counts
from reelsift.queries import sampling, text
from reelsift.sources.tables import table_path
from tests.helpers import LabelledVectors, to_sorted_pandas, compute_tfidf_matrix


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_svd_component_norms_match_singular_values(spark, data_dir):
    reviews = pd.read_parquet(table_path(data_dir, "reviews")).sort_values(
        "review_id", ignore_index=True
    )
    actual = to_sorted_pandas(text.review_text_svd(spark, data_dir), "review_id")
    assert actual.review_id.equals(reviews.review_id)

    tfidf = compute_tfidf_matrix(reviews.review_text)
    components = np.stack(actual.svd)
    eigenvalues = np.pad(np.linalg.eigvalsh(tfidf @ tfidf.T)[::-1], (0, 100))[:100]
    np.testing.assert_allclose(
        np.linalg.norm(components, axis=0),
        np.sqrt(eigenvalues * (eigenvalues > 1e-9)),
        rtol=0.02,
    )
    assert (
        np.linalg.norm(components, axis=1) <= np.linalg.norm(tfidf, axis=1) * (1 + 1e-9)
    ).all()
    for duplicate_indices in reviews.groupby(
        reviews.review_text.str.lower()
    ).indices.values():
        assert (components[duplicate_indices] == components[duplicate_indices[0]]).all()


def test_principal_components_match_eigenvectors(spark, data_dir):
    dataset = LabelledVectors.read(data_dir).scaled()
    train, _ = dataset.split()
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(train.features.T))
    )
    cumulative_ratio = np.cumsum(variances) / variances.sum()
    n_components = min(125, 1 + (cumulative_ratio < 0.95).sum())

    report = to_sorted_pandas(
        sampling.pca_explained_variance(spark, data_dir), "component"
    )
    np.testing.assert_allclose(report.explained_variance, variances[:125], atol=1e-9)
    np.testing.assert_allclose(
        report.cumulative_ratio, cumulative_ratio[:125], atol=1e-9
    )
    assert report.component[report.kept].tolist() == list(range(1, n_components + 1))

    sign_aligned = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(149)]
    )
    expected = (dataset.features - train.features.mean(axis=0)) @ sign_aligned[
        :, :n_components
    ]
    actual = to_sorted_pandas(sampling.pca_projection(spark, data_dir), "row_id")
    np.testing.assert_allclose(np.stack(actual.components), expected, atol=1e-7)
    assert np.array_equal(actual.split == "test", dataset.ids % 5 == 0)
