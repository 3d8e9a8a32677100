"""Ridge, lasso and elastic net salary models from a single aggregation.

Means and covariances are sufficient statistics for a penalised least-squares fit. Spark computes
them per cell (a combination of category codes, of which the codebook allows under two hundred)
without building one-hot vectors. Any number of penalties, and any union of cells such as "all
earlier quarters", can then be fitted on a matrix of about twenty columns with no further scan.

The objective matches Spark ML's ``LinearRegression`` with standardisation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wagepanel.codebook import SALARY
from wagepanel.errors import NotConvergedError, NoTrainingRowsError
from wagepanel.operators.equations import INTERCEPT, WageEquation, indicator_term
from wagepanel.operators.features import ALL_PREDICTORS, Predictors
from wagepanel.operators.frames import collect_bounded

_MAX_STEPS = 200_000
_STEP_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Penalty:
    """Regularisation strength and elastic net mixing ratio (0 for ridge, 1 for lasso)."""

    reg_param: float
    elastic_net_param: float


def compute_cell_moments(
    df: DataFrame, predictors: Predictors = ALL_PREDICTORS, by: Sequence[str] = ()
) -> list[Row]:
    """Collect the count and numeric ranges, means and covariances, grouped by codes and ``by``."""
    numeric_cols = (SALARY, *predictors.numeric)

    def build_agg_sql(function: str) -> str:
        return (
            "array(" + ", ".join(f"{function}({name})" for name in numeric_cols) + ")"
        )

    covariance_sql = ", ".join(
        f"covar_pop({min(x, y)}, {max(x, y)})"
        for x in numeric_cols
        for y in numeric_cols
    )
    group_cols = [*by, *predictors.codes]
    cells = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.expr(build_agg_sql("min")).alias("lows"),
        F.expr(build_agg_sql("max")).alias("highs"),
        F.expr(build_agg_sql("avg")).alias("means"),
        F.expr(f"array({covariance_sql})").alias("covariances"),
    )
    return sorted(
        collect_bounded(cells.filter("n > 0"), "the table of code combinations")
    )


class LeastSquares:
    """A regression of salary on the predictors, fitted from cell moments with any penalty.

    The features are the numeric predictors and one indicator for each observed category code.
    """

    def __init__(self, cells: Sequence[Row], predictors: Predictors = ALL_PREDICTORS):
        if not cells:
            raise NoTrainingRowsError("there are no rows to fit a linear model on")
        levels = [
            (name, code)
            for name in predictors.codes
            for code in _distinct_codes(cells, name)
        ]
        self.terms = [
            *predictors.numeric,
            *(indicator_term(*level) for level in levels),
        ]
        self.n = sum(cell.n for cell in cells)

        # The columns are salary, then the features. An indicator is constant within a cell, so by
        # the law of total covariance it contributes only to the between-cell covariance.
        indicators = np.array(
            [[cell[name] == code for name, code in levels] for cell in cells]
        )
        weights = np.array([cell.n / self.n for cell in cells])

        def stack_cell_stats(statistic: str) -> np.ndarray:
            return np.hstack([[cell[statistic] for cell in cells], indicators])

        means = weights @ stack_cell_stats("means")
        centred_means = stack_cell_stats("means") - means
        covariance = (centred_means.T * weights) @ centred_means
        num_numeric = 1 + len(predictors.numeric)
        within_cov = weights @ np.array([cell.covariances for cell in cells])
        covariance[:num_numeric, :num_numeric] += within_cov.reshape(
            num_numeric, num_numeric
        )

        min_values = stack_cell_stats("lows").min(axis=0)
        has_variance = min_values < stack_cell_stats("highs").max(axis=0)
        self._means = np.where(has_variance, means, min_values)
        self._covariance = covariance * np.outer(has_variance, has_variance)
        self._deviations = np.sqrt(np.diag(self._covariance))

    @classmethod
    def of(
        cls, df: DataFrame, predictors: Predictors = ALL_PREDICTORS
    ) -> "LeastSquares":
        """Build the regression from all rows of ``df``."""
        return cls(compute_cell_moments(df, predictors), predictors)

    @property
    def mean_salary(self) -> float:
        """The mean salary of the training rows."""
        return float(self._means[0])

    def fit(self, penalty: Penalty) -> WageEquation:
        """Fit the equation minimising ``objective``, in original units. Constant features get 0."""
        slopes = np.zeros(len(self.terms))
        salary_std = self._deviations[0]
        varying_idx = np.flatnonzero(self._deviations[1:])
        if salary_std and len(varying_idx):
            columns = np.concatenate([[0], varying_idx + 1])
            stds = self._deviations[columns]
            covariance = self._covariance[np.ix_(columns, columns)]
            correlation = covariance / stds / stds[:, None]
            reg_strength = penalty.reg_param / salary_std
            l1_penalty = reg_strength * penalty.elastic_net_param
            hessian = correlation[1:, 1:] + (reg_strength - l1_penalty) * np.eye(
                len(varying_idx)
            )
            standardised_slopes = _solve_elastic_net(
                hessian, correlation[0, 1:], l1_penalty
            )
            slopes[varying_idx] = standardised_slopes * salary_std / stds[1:]
        intercept = self._means[0] - slopes @ self._means[1:]
        return WageEquation(
            {INTERCEPT: float(intercept), **dict(zip(self.terms, slopes.tolist()))}
        )

    def objective(self, equation: WageEquation, penalty: Penalty) -> float:
        """Return half the training MSE plus the penalty on the standardised slopes."""
        slopes = np.array([equation.coefficients[term] for term in self.terms])
        residual_coefs = np.concatenate([[1.0], -slopes])
        bias = residual_coefs @ self._means - equation.coefficients[INTERCEPT]
        mse = max(residual_coefs @ self._covariance @ residual_coefs, 0.0) + bias**2
        scaled = slopes * self._deviations[1:]
        l1_term = np.abs(scaled).sum()
        l2_term = scaled @ scaled / (2 * self._deviations[0]) if scaled.any() else 0.0
        reg_term = (
            penalty.elastic_net_param * l1_term
            + (1 - penalty.elastic_net_param) * l2_term
        )
        return float(mse / 2 + penalty.reg_param * reg_term)


def _distinct_codes(cells: Sequence[Row], name: str) -> list[str]:
    return sorted({cell[name] for cell in cells})


def _solve_elastic_net(
    hessian: np.ndarray, linear_term: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Return the b that minimises ``b'hessian b / 2 - linear_term'b + l1_penalty * sum(|b|)``.

    Without an L1 penalty this is a linear system. Otherwise, accelerated proximal gradient descent
    (FISTA; Beck and Teboulle, 2009) handles the collinearity of complete sets of indicators.
    """
    if not l1_penalty:
        return np.linalg.lstsq(hessian, linear_term)[0]
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    coefs = lookahead = np.zeros_like(linear_term)
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        updated = lookahead - step_size * (hessian @ lookahead - linear_term)
        next_coefs = updated - np.clip(
            updated, -step_size * l1_penalty, step_size * l1_penalty
        )
        if np.abs(next_coefs - lookahead).max() < _STEP_TOLERANCE:
            return next_coefs
        should_restart = (lookahead - next_coefs) @ (next_coefs - coefs) > 0
        momentum_steps = 0 if should_restart else momentum_steps + 1
        coefs, lookahead = next_coefs, next_coefs + momentum_steps / (
            momentum_steps + 3
        ) * (next_coefs - coefs)
    raise NotConvergedError(f"the lasso fit has not converged after {_MAX_STEPS} steps")
