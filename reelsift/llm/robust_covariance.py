"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the subset of rows, a fixed fraction of the group, whose covariance has the
smallest determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the rows
closest to the current estimate and refit on them. Ridge regularization keeps the covariance nonsingular when most rows
share a value (Boudt et al., 2020). Each step aggregates rows before the shuffle, so groups can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.operators.joins import lookup_join
from reelsift.session import materialize

# Distances are ranked in bins 3% wide. Rows in the cutoff bin, which includes all ties, get equal fractional weight.
_BINS_PER_LOG_UNIT = 16
_MIN_IMPROVEMENT = 0.01


def chi_square_cdf(x: float, dof: int) -> float:
    half_x, shape = x / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """A ridge-regularized MCD estimator.

    ``least_deviations`` holds the standard deviation that the ridge adds in each dimension. ``support`` is the
    fraction of each group's rows used for the estimate.
    """

    least_deviations: Sequence[float]
    support: float = 0.75

    def fit(self, points: DataFrame, min_rows: int) -> DataFrame:
        """Return ``(group, centre, cholesky, log_det)`` for each group with at least ``min_rows`` rows.

        ``points`` is a materialized DataFrame of ``(group, vector)``. C-steps run from two initial estimates, classical
        and quartile-based, until the determinant stops decreasing. The ridge bounds the determinant from below, which
        guarantees termination.
        """
        initial_state = {"log_det": F.lit(math.inf), "shrinks": F.lit(True)}
        estimates = materialize(
            self._starts(points, min_rows).withColumns(initial_state)
        )
        while not estimates.where("shrinks").isEmpty():
            updated = self._concentrate(points, estimates.where("shrinks"))
            estimates = materialize(
                estimates.where("NOT shrinks").union(updated).repartition("group")
            )
        best = F.min_by(
            F.struct("centre", "cholesky", "log_det"), F.struct("log_det", "start")
        ).alias("best")
        return materialize(
            estimates.groupBy("group").agg(best).select("group", "best.*")
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``vector`` from ``centre``.

        Uses forward substitution with the ``cholesky`` factor.
        """
        whitened = []
        factor = dict(
            zip(
                self._lower_triangle,
                map(F.col("cholesky").getItem, range(self._n_entries)),
            )
        )
        for i in self._coordinates:
            partial_sum = sum(factor[i, j] * whitened[j] for j in range(i))
            whitened.append(
                (F.col("vector")[i] - F.col("centre")[i] - partial_sum) / factor[i, i]
            )
        return sum(value * value for value in whitened)

    @property
    def _coordinates(self) -> range:
        return range(len(self.least_deviations))

    @property
    def _lower_triangle(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._coordinates for j in range(i + 1)]

    @property
    def _n_entries(self) -> int:
        return len(self._lower_triangle)

    def _moments(self) -> dict[str, Column]:
        vector = F.col("vector")
        first_moments = {f"x{i}": vector[i] for i in self._coordinates}
        return first_moments | {
            f"x{i}x{j}": vector[i] * vector[j] for i, j in self._lower_triangle
        }

    def _from_mean_moments(self, correction: float) -> tuple[Column, Column]:
        covariances = (
            F.col(f"x{i}x{j}") - F.col(f"x{i}") * F.col(f"x{j}")
            for i, j in self._lower_triangle
        )
        centre = F.array(*(f"x{i}" for i in self._coordinates))
        return centre.alias("centre"), F.array(
            *(correction * cov for cov in covariances)
        ).alias("covariance")

    def _starts(self, points: DataFrame, min_rows: int) -> DataFrame:
        means = [F.avg(moment).alias(name) for name, moment in self._moments().items()]
        # Rounding bounds the number of distinct values that an exact percentile has to count.
        quartiles = [
            F.percentile(F.rint(F.col("vector")[i] * 100) / 100, [0.25, 0.5, 0.75])
            for i in self._coordinates
        ]
        group_stats = points.groupBy("group").agg(
            F.count("*").alias("n"), F.array(*quartiles).alias("q"), *means
        )

        variances = F.transform("q", lambda q: F.pow((q[2] - q[0]) / 1.349, 2))
        diagonal = F.array(
            *(variances[i] if i == j else F.lit(0.0) for i, j in self._lower_triangle)
        )
        robust = F.struct(
            F.transform("q", lambda q: q[1]).alias("centre"),
            diagonal.alias("covariance"),
        )
        candidates = F.posexplode(
            F.array(robust, F.struct(*self._from_mean_moments(1.0)))
        ).alias("start", "estimate")
        initial_estimates = group_stats.where(F.col("n") >= min_rows).select(
            "group", candidates
        )
        return self._factorized(
            initial_estimates.select("group", "start", "estimate.*")
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step in a single pass: sum the moments by distance bin, then aggregate the nearest bins."""
        current = F.struct(
            "start", "centre", "cholesky", F.col("log_det").alias("earlier_log_det")
        )
        by_group = estimates.groupBy("group").agg(
            F.collect_list(current).alias("estimates")
        )
        joined = lookup_join(points, by_group, ["group"], "vector").select(
            "group", "vector", F.inline("estimates")
        )

        group_cols = ["group", "start", "earlier_log_det"]
        moments = self._moments()
        distance_bin = F.floor(
            F.log(self.squared_distance() + 1e-3) * _BINS_PER_LOG_UNIT
        ).alias("bin")
        sums = (F.sum(moment).alias(name) for name, moment in moments.items())
        bins = joined.groupBy(*group_cols, distance_bin).agg(
            F.count("*").alias("n"), *sums
        )

        n_support = F.ceil(
            self.support * F.sum("n").over(Window.partitionBy(*group_cols))
        )
        n_closer = F.sum("n").over(
            Window.partitionBy(*group_cols).orderBy("bin")
        ) - F.col("n")
        support_bins = bins.withColumn(
            "taken", F.least(n_support - n_closer, F.col("n"))
        ).where("taken > 0")
        means = (
            (F.sum(F.col(name) * F.col("taken") / F.col("n")) / F.sum("taken")).alias(
                name
            )
            for name in moments
        )
        updated = (
            support_bins.groupBy(*group_cols)
            .agg(*means)
            .select(*group_cols, *self._from_mean_moments(self._consistency()))
        )
        has_improved = F.col("log_det") < F.col("earlier_log_det") - _MIN_IMPROVEMENT
        return (
            self._factorized(updated)
            .withColumn("shrinks", has_improved)
            .drop("earlier_log_det")
        )

    def _consistency(self) -> float:
        """Return the consistency factor that corrects for truncating a normal distribution to the support fraction."""
        dof = len(self.least_deviations)
        return self.support / chi_square_cdf(
            chi_square_quantile(self.support, dof), dof + 2
        )

    def _factorized(self, estimates: DataFrame) -> DataFrame:
        """Replace ``covariance`` with the Cholesky factor and log determinant of its ridge-regularized form."""
        passthrough_cols = estimates.drop("covariance").columns
        factor = {}
        for idx, (i, j) in enumerate(self._lower_triangle):
            residual = F.col("covariance")[idx] - sum(
                factor[i, k] * factor[j, k] for k in range(j)
            )
            value = (
                F.sqrt(residual + self.least_deviations[i] ** 2)
                if i == j
                else residual / factor[j, j]
            )
            estimates, factor[i, j] = estimates.withColumn(f"l{idx}", value), F.col(
                f"l{idx}"
            )
        log_det = 2 * sum(F.log(factor[i, i]) for i in self._coordinates)
        return estimates.select(
            *passthrough_cols,
            F.array(*factor.values()).alias("cholesky"),
            log_det.alias("log_det"),
        )
