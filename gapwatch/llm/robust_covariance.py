"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of the most concentrated fraction of a group's points. It is
computed with C-steps (Rousseeuw and Van Driessen, 1999) from two deterministic initializations.
Ridge regularization keeps it defined when a feature is constant (Boudt et al., 2020).

Each step makes one pass over the points and aggregates their moments into narrow distance bins. The
nearest points are selected from a bounded number of bins, so no task sorts or holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.operators.relational import skew_safe_join
from gapwatch.workspace import stored

_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class MinCovarianceEstimator:
    """MCD estimator for rows with a non-null `group` and an array column `point`.

    `least_spread` holds one standard deviation per feature, whose square is added to the estimated
    variance. `support` is the fraction of each group used for the estimate. Iteration stops when no
    log-determinant changes by more than `tolerance`, or after `max_steps`.
    """

    least_spread: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 20

    def fit(self, points: DataFrame) -> DataFrame:
        """Return one row per group with its fitted estimate, for use in `with_distances`."""
        # Initial estimates are rough, so use only the nearest half, where outliers are rarest.
        estimates = stored(
            self._concentrated(points, stored(self._starts(points)), 0.5)
        )
        for _ in range(self.max_steps):
            estimates = stored(self._concentrated(points, estimates, self.support))
            if estimates.filter(
                F.expr("abs(before - log_det)") > self.tolerance
            ).isEmpty():
                break
        by_log_det = Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
        best = estimates.withColumn("place", F.row_number().over(by_log_det)).filter(
            "place = 1"
        )
        return stored(self._reweighted(points, best))

    def with_distances(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Join points to their group's estimates, adding the squared Mahalanobis `distance`.

        The distance is null for groups without an estimate.
        """
        distance_expr = " + ".join(
            f"{1 if i == j else 2} * p{i}_{j} * (point[{i}] - m{i}) * (point[{j}] - m{j})"
            for i, j in self._pairs
        )
        joined = skew_safe_join(points, estimates, ["group"], "left")
        return joined.withColumn("distance", F.abs(F.expr(distance_expr)))

    @property
    def _axes(self) -> range:
        return range(len(self.least_spread))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._axes, 2))

    def _moments(self) -> dict[str, Column]:
        """Build aggregate expressions for the mean of each feature and each pairwise product."""
        terms = {f"m{i}": f"point[{i}]" for i in self._axes}
        terms |= {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._pairs}
        return {name: F.expr(f"avg({term}) AS {name}") for name, term in terms.items()}

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: classical, and spherical at the median (outlier-robust)."""
        classical = points.groupBy("group").agg(*self._moments().values())
        # Rounding bounds the number of distinct values that the exact median has to count.
        medians = [
            F.expr(f"median(rint(point[{i}] / {stddev / 8}D)) * {stddev / 8}D AS m{i}")
            for i, stddev in enumerate(self.least_spread)
        ]
        products = {f"m{i}_{j}": F.expr(f"m{i} * m{j}") for i, j in self._pairs}
        spherical = points.groupBy("group").agg(*medians).withColumns(products)
        initial = [
            df.withColumn("start", F.lit(n))
            for n, df in enumerate((classical, spherical))
        ]
        return self._estimates(DataFrame.unionByName(*initial), inflation=1.0)

    def _concentrated(
        self, points: DataFrame, estimates: DataFrame, fraction: float
    ) -> DataFrame:
        """Refit on each group's nearest points (one C-step), prorating the boundary bin."""
        moments = self._moments()
        bins = (
            self.with_distances(points, estimates)
            .withColumn("bin", F.floor(F.log1p("distance") * _BINS_PER_LOG_UNIT))
            .groupBy("group", "start", "bin")
            .agg(
                F.count("*").alias("size"),
                F.max("log_det").alias("before"),
                *moments.values(),
            )
        )
        group_window = Window.partitionBy("group", "start")
        bin_size = F.col("size")
        support_size = F.ceil(fraction * F.sum(bin_size).over(group_window))
        n_preceding = F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size
        weighted_means = [
            F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments
        ]
        support_moments = (
            bins.withColumn("taken", F.least(bin_size, support_size - n_preceding))
            .filter(F.col("taken") > 0)
            .groupBy("group", "start")
            .agg(F.max("before").alias("before"), *weighted_means)
        )
        return self._estimates(support_moments, self._inflation(self.support))

    def _reweighted(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Refit on all inliers to improve statistical efficiency."""
        threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.with_distances(points, estimates).filter(
            F.col("distance") <= threshold
        )
        moments = inliers.groupBy("group").agg(*self._moments().values())
        return self._estimates(moments, self._inflation(_REWEIGHTING_QUANTILE))

    def _inflation(self, fraction: float) -> float:
        """Return the variance consistency factor for a normal trimmed to its central `fraction`."""
        n_dims = len(self._axes)
        return fraction / _chi_squared_cdf(
            chi_squared_quantile(fraction, n_dims), n_dims + 2
        )

    def _estimates(self, moments: DataFrame, inflation: float) -> DataFrame:
        """Convert moments to the mean `m`, the precision matrix `p` and the covariance `log_det`.

        Applying the sweep operator to every axis of a symmetric matrix yields its negated inverse,
        and the product of the pivots is its determinant.
        """

        def cell(i: int, j: int) -> str:
            return f"p{min(i, j)}_{max(i, j)}"

        def covariance_expr(i: int, j: int) -> str:
            ridge = self.least_spread[i] ** 2 if i == j else 0.0
            return f"{inflation}D * (m{i}_{j} - m{i} * m{j}) + {ridge}D"

        def sweep_expr(i: int, j: int, axis: int) -> str:
            pivot = cell(axis, axis)
            if axis in (i, j):
                return f"{-1 if i == j else cell(i, j)} / {pivot}"
            return f"{cell(i, j)} - {cell(i, axis)} * {cell(axis, j)} / {pivot}"

        base_cols = moments.drop(*(f"m{i}_{j}" for i, j in self._pairs)).columns
        cells = [f"{covariance_expr(i, j)} AS {cell(i, j)}" for i, j in self._pairs]
        df = moments.selectExpr(*base_cols, "0D AS log_det", *cells)
        for axis in self._axes:
            cells = [
                f"{sweep_expr(i, j, axis)} AS {cell(i, j)}" for i, j in self._pairs
            ]
            df = df.selectExpr(
                *base_cols, f"log_det + ln({cell(axis, axis)}) AS log_det", *cells
            )
        inverse = [f"-{cell(i, j)} AS {cell(i, j)}" for i, j in self._pairs]
        return df.selectExpr(*base_cols, "log_det", *inverse)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile for `dof` degrees of freedom, found by bisection.

    This is the squared Mahalanobis distance that encloses `probability` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + k for k in range(100 + int(value)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
