"""Column means and covariances, and the correlations and regressions derived from them.

Spark aggregates the rows in a single pass. The size of the result is independent of the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit with an intercept, in the units of the original columns."""

    intercept: float
    coefficients: dict[str, float]
    r_squared: float | None
    is_unique: bool

    def prediction(self) -> Column:
        """Return an expression that computes the fitted value from the feature columns."""
        features = [col(name) for name in self.coefficients]
        return weighted_sum(features, list(self.coefficients.values())) + self.intercept


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances, in the order of ``columns``."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def inverse_scale(self) -> np.ndarray:
        """The reciprocal of each column's standard deviation, or 0 for a constant column."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with zeros in a constant column's row and column."""
        return self.covariance * np.outer(self.inverse_scale, self.inverse_scale)

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of columns."""
        idx = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.count,
            self.mean[idx],
            self.covariance[np.ix_(idx, idx)],
        )

    def standardized(self) -> list[Column]:
        """Return a z-score expression for each column. Constant columns become 0."""
        return [
            (col(name) - float(mean)) * float(factor)
            for name, mean, factor in zip(
                self.columns, self.mean, self.inverse_scale, strict=True
            )
        ]

    def regress(self, target: str) -> LinearFit:
        """Regress ``target`` on all other columns, using the minimum-norm fit if rank-deficient."""
        features = self.select([name for name in self.columns if name != target])
        joint = self.select([*features.columns, target])
        target_covariance = joint.covariance[-1, :-1]
        target_variance = joint.covariance[-1, -1]
        inverse_scale = features.inverse_scale
        solution, _, rank, _ = np.linalg.lstsq(
            features.correlation,
            target_covariance * inverse_scale,
            rcond=_RANK_TOLERANCE,
        )
        slopes = solution * inverse_scale
        return LinearFit(
            intercept=float(joint.mean[-1] - slopes @ features.mean),
            coefficients=dict(zip(features.columns, slopes.tolist(), strict=True)),
            r_squared=(
                float(slopes @ target_covariance / target_variance)
                if target_variance
                else None
            ),
            is_unique=bool(rank == len(features.columns)),
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over the rows with no missing values in ``columns``."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, has_variance, pair_covariances = (
        df.dropna(subset=list(columns))
        .agg(
            F.count("*"),
            array(*(avg(name) for name in columns)),
            array(*(F.min(name) < F.max(name) for name in columns)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
        )
        .first()
    )
    mean = np.zeros(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    if count:
        mean[:] = means
        for (i, j), pair_covariance in zip(pairs, pair_covariances, strict=True):
            # Merging partial aggregates can give a constant column a tiny nonzero variance.
            if has_variance[i] and has_variance[j]:
                covariance[i, j] = covariance[j, i] = pair_covariance
    return Moments(tuple(columns), count, mean, covariance)


def weighted_sum(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the dot product of columns and constant weights."""
    terms = (
        value * float(weight) for value, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, lit(0.0))
