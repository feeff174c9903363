"""Reference gradient boosting implementation that fits trees sequentially on in-memory rows, without histograms."""

import math

import numpy as np


def compute_reference_margins(rows, is_training, thresholds, settings):
    """Return the final margin for each row, given the candidate split ``thresholds`` for each feature."""
    goes_left = (rows.features[:, :, None] <= thresholds).reshape(len(rows.ids), -1)
    n_spoilers = rows.labels[is_training].sum()
    margins = np.full(
        len(rows.ids),
        math.log((n_spoilers + 0.5) / (is_training.sum() - n_spoilers + 0.5)),
    )
    for _ in range(settings.n_trees):
        probs = 1 / (1 + np.exp(-margins))
        row_stats = (
            np.array([rows.labels - probs, probs * (1 - probs), np.ones(len(probs))])
            * is_training
        )
        leaves = _grow_leaves(goes_left, row_stats, settings)
        for indices in leaves if len(leaves) > 1 else []:
            residual_sum, hessian_sum, _ = row_stats[:, indices].sum(axis=1)
            margins[indices] += (
                settings.learning_rate
                * residual_sum
                / (hessian_sum + settings.l2 + 1e-6)
            )
    return margins


def _grow_leaves(goes_left, row_stats, settings):
    def score_leaf(sums):
        return sums[0] ** 2 / (sums[1] + settings.l2 + 1e-6)

    def find_best_split(indices, depth):
        """Return a leaf's best split gain, row indices, left-child mask and depth."""
        child_stats = [
            row_stats[:, indices] @ mask
            for mask in (goes_left[indices], ~goes_left[indices])
        ]
        is_valid = [
            (stats[1] >= settings.min_leaf_weight)
            & (stats[2] >= settings.min_leaf_rows)
            for stats in child_stats
        ]
        scores = (
            sum(map(score_leaf, child_stats))
            * np.all(is_valid, axis=0)
            * (depth != settings.max_depth)
        )
        best_split = np.argmax(scores >= scores.max() * (1 - 1e-9))
        return (
            scores[best_split]
            - score_leaf(row_stats[:, indices].sum(axis=1)) * (1 + 1e-6),
            indices,
            goes_left[indices, best_split],
            depth,
        )

    leaves = [find_best_split(np.arange(len(goes_left)), 0)]
    while True:
        leaves.sort(key=lambda leaf: -round(leaf[0], 9))
        n_splits = sum(leaf[0] > 1e-6 for leaf in leaves)
        if settings.max_leaves:
            n_splits = min(
                n_splits, math.ceil(len(leaves) / 2), settings.max_leaves - len(leaves)
            )
        if not n_splits:
            return [leaf[1] for leaf in leaves]
        children = [
            (indices[mask], depth + 1)
            for _, indices, left_mask, depth in leaves[:n_splits]
            for mask in (left_mask, ~left_mask)
        ]
        leaves = leaves[n_splits:] + [find_best_split(*child) for child in children]
