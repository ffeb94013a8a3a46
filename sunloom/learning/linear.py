"""Linear models fitted from sufficient statistics.

Least squares, ridge and lasso need only the count, means and covariances of the features and label.
Spark computes these moments per key in one pass, and moments of disjoint sets of rows can be merged.
Coefficient arrays hold the intercept followed by the weights of the unscaled features.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, pandas_udf

from sunloom.learning.examples import FEATURES, LABEL

COEFFICIENT_NAMES = ("intercept", *(f"w_{feature}" for feature in FEATURES))

_TERMS = (*FEATURES, LABEL)
# Relative singular value cutoff below which features are treated as exactly collinear.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for linear models. ``scatter`` sums the centered cross-products; the label is last."""

    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def aggregate() -> Column:
        """Return an aggregate expression that packs a group's moments into one array."""
        means = [f"avg({term})" for term in _TERMS]
        covariances = [
            f"covar_pop({min(a, b)}, {max(a, b)})" for a in _TERMS for b in _TERMS
        ]
        return expr(f"array(count(*), {', '.join(means + covariances)})")

    @classmethod
    def unpack(cls, packed: Sequence[float]) -> "Moments":
        """Build ``Moments`` from an array produced by ``aggregate``."""
        means, *covariances = np.reshape(packed[1:], (-1, len(_TERMS)))
        return cls(int(packed[0]), means, np.array(covariances) * packed[0])

    def __add__(self, other: "Moments") -> "Moments":
        n_rows = self.n_rows + other.n_rows
        mean_diff = other.means - self.means
        between_scatter = np.outer(mean_diff, mean_diff) * (
            self.n_rows * other.n_rows / n_rows
        )
        return Moments(
            n_rows,
            self.means + mean_diff * (other.n_rows / n_rows),
            self.scatter + other.scatter + between_scatter,
        )

    def mean_squared_error(self, coefficients: np.ndarray) -> float:
        """Return the MSE of a linear model on the rows these moments describe."""
        residual_weights = np.append(coefficients[1:], -1.0)
        residual_variance = (
            max(residual_weights @ self.scatter @ residual_weights, 0.0) / self.n_rows
        )
        return float(
            residual_variance + (coefficients[0] + residual_weights @ self.means) ** 2
        )

    def ridge(self, penalty: float = 0.0) -> np.ndarray:
        """Minimise the sum of squared errors plus ``penalty`` times the squared weights; 0 is least squares."""
        scatter = self.scatter[:-1, :-1]
        target = self.scatter[:-1, -1]
        solve = np.linalg.solve if penalty else _min_norm_solution
        return self._with_intercept(
            solve(scatter + penalty * np.eye(len(target)), target)
        )

    def lasso(self, alpha: float) -> np.ndarray:
        """Minimise ``lasso_cost`` exactly.

        For fixed weight signs the optimum solves a linear system, and three features have only 27 sign
        patterns. Coordinate descent would converge slowly because the features are nearly collinear.
        """

        def solve_for_signs(signs: tuple[int, ...]) -> np.ndarray:
            active = np.flatnonzero(signs)
            penalised_target = self.scatter[:-1, -1] - alpha * self.n_rows * np.array(
                signs, dtype=float
            )
            weights = np.zeros(len(signs))
            weights[active] = _min_norm_solution(
                self.scatter[np.ix_(active, active)], penalised_target[active]
            )
            return self._with_intercept(weights)

        candidates = map(
            solve_for_signs, itertools.product((0, 1, -1), repeat=len(FEATURES))
        )
        return min(
            candidates, key=lambda coefficients: self.lasso_cost(coefficients, alpha)
        )

    def lasso_cost(self, coefficients: np.ndarray, alpha: float) -> float:
        """Return the lasso objective: half the MSE plus ``alpha`` times the L1 norm of the weights."""
        return self.mean_squared_error(coefficients) / 2 + alpha * float(
            np.abs(coefficients[1:]).sum()
        )

    def _with_intercept(self, weights: np.ndarray) -> np.ndarray:
        return np.append(self.means[-1] - self.means[:-1] @ weights, weights)


def _min_norm_solution(scatter: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(scatter, target, rcond=_RANK_TOLERANCE)[0]


def collect_moments(df: DataFrame, group_col: Column) -> dict[object, Moments]:
    """Collect per-group moments to the driver. ``group_col`` must have low cardinality, e.g. folds or weeks."""
    rows = df.groupBy(group_col.alias("block")).agg(Moments.aggregate()).collect()
    return {key: Moments.unpack(packed) for key, packed in rows}


def pooled_moments(df: DataFrame) -> Moments | None:
    """Return the moments of all rows, or None if ``df`` is empty."""
    return collect_moments(df, lit("all")).get("all")


def fit_ridge(
    df: DataFrame, keys: Sequence[str], penalty: float, min_rows: int
) -> DataFrame:
    """Fit ridge ``coefficients`` for each key with at least ``min_rows`` rows."""

    @pandas_udf("array<double>")
    def solve_ridge(packed: pd.Series) -> pd.Series:
        return packed.map(lambda moments: Moments.unpack(moments).ridge(penalty))

    moments_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), Moments.aggregate().alias("moments")
    )
    return moments_df.where(col("n_rows") >= min_rows).select(
        *keys, solve_ridge("moments").alias("coefficients")
    )


def linear_prediction(coefficients: Column) -> Column:
    """Return each row's prediction from its features and an array column of coefficients."""
    terms = (
        coefficients[i] * col(feature) for i, feature in enumerate(FEATURES, start=1)
    )
    return sum(terms, coefficients[0])
