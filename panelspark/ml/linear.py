"""Linear models fitted from sufficient statistics: means and cross products.

Spark aggregates any number of rows into these statistics in one pass. Least squares, ridge and lasso fits, and
their errors on held-out rows, are then computed from a matrix with one row per predictor.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import quoted
from panelspark.operators.correlation import SINGULARITY_TOLERANCE
from panelspark.operators.moments import pairwise_moments

LASSO_TOLERANCE = 1e-13
LASSO_SWEEPS = 100_000
# Tolerance for the KKT conditions, which compare each predictor's correlation with the residuals to the penalty.
LASSO_SLACK = 1e-9


class UnfinishedFitError(ArithmeticError):
    """Raised when an iterative fit stops before converging."""


class Scatter(NamedTuple):
    """Row count, means and centred cross products of a set of complete rows. The label is the last column."""

    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def per_group(
        cls, df: DataFrame, columns: list[str], group: str
    ) -> list["Scatter"]:
        """Compute one ``Scatter`` per value of a low-cardinality column, such as a fold number."""
        return list(cls.by_group(df, columns, group).values())

    @classmethod
    def by_group(
        cls, df: DataFrame, columns: list[str], group: str
    ) -> dict[object, "Scatter"]:
        """Like ``per_group``, but return a dict keyed by group value in ascending order."""
        moments_pdf = pairwise_moments(df, columns, [group]).toArrow().to_pandas()
        return {
            value: cls(
                int(group_pdf["n_pairs"].iloc[0]),
                group_pdf.groupby("column_a")["mean_a"].first()[columns].to_numpy(),
                group_pdf.pivot(index="column_a", columns="column_b", values="products")
                .loc[columns, columns]
                .to_numpy(),
            )
            for value, group_pdf in moments_pdf.groupby(group)
        }

    @classmethod
    def pooled(cls, scatters: Sequence["Scatter"]) -> "Scatter":
        n = sum(s.n for s in scatters)
        means = sum(s.n * s.means for s in scatters) / n
        return cls(
            n,
            means,
            sum(
                s.products + s.n * np.outer(s.means - means, s.means - means)
                for s in scatters
            ),
        )

    def of_predictors(self, predictor_indices: Sequence[int]) -> "Scatter":
        """Return the statistics for the selected predictors and the label."""
        indices = [*predictor_indices, -1]
        return Scatter(
            self.n, self.means[indices], self.products[np.ix_(indices, indices)]
        )

    def ridge_weights(self, alpha: float) -> np.ndarray:
        """Minimise ``SSE + alpha * sum(w ** 2)``. If not unique, use the minimum-norm solution in standardised units."""
        gram = self.products[:-1, :-1] + alpha * np.eye(len(self.means) - 1)
        has_variance = np.diag(self.products)[:-1] > 0
        scale = np.divide(
            1.0, np.sqrt(np.diag(gram)), out=np.zeros(len(gram)), where=has_variance
        )
        standardised = gram * np.outer(scale, scale)
        target = self.products[:-1, -1] * scale
        return (
            np.linalg.lstsq(standardised, target, rcond=SINGULARITY_TOLERANCE)[0]
            * scale
        )

    def lasso_weights(self, alpha: float) -> np.ndarray:
        """Minimise ``SSE / (2 * n) + alpha * sum(abs(w))`` by coordinate descent."""
        gram = self.products[:-1, :-1]
        target = self.products[:-1, -1]
        weights = np.zeros(len(target))
        norms = np.sqrt(np.diag(self.products))
        for _ in range(LASSO_SWEEPS):
            prev_weights = weights.copy()
            for j in np.flatnonzero(norms[:-1]):
                rho = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
                weights[j] = (
                    rho - min(max(rho, -alpha * self.n), alpha * self.n)
                ) / gram[j, j]
            if (
                np.abs(weights - prev_weights) @ norms[:-1]
                <= LASSO_TOLERANCE * norms[-1]
            ):
                break
        neg_gradient = target - gram @ weights
        penalty = alpha * self.n
        kkt_violation = np.where(
            weights == 0,
            np.abs(neg_gradient) - penalty,
            np.abs(neg_gradient - penalty * np.sign(weights)),
        )
        if (kkt_violation > LASSO_SLACK * norms[:-1] * norms[-1]).any():
            raise UnfinishedFitError(
                f"The lasso is not optimal after {LASSO_SWEEPS} sweeps"
            )
        return weights

    def intercept(self, weights: np.ndarray) -> float:
        """Return the optimal unpenalised intercept for the given weights."""
        return float(self.means[-1] - weights @ self.means[:-1])

    def squared_error(self, weights: np.ndarray, intercept: float) -> float:
        """Return a linear model's sum of squared errors over these rows."""
        residual_coefs = np.append(-weights, 1.0)
        return max(
            0.0,
            float(
                residual_coefs @ self.products @ residual_coefs
                + self.n * (residual_coefs @ self.means - intercept) ** 2
            ),
        )


class LinearModel(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A pipeline stage that computes an intercept plus a weighted sum of columns as a SQL expression."""

    weights = Param(
        Params._dummy(),
        "weights",
        "one weight per input column",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(), "intercept", "the constant term", TypeConverters.toFloat
    )

    @classmethod
    def of(
        cls, columns: Sequence[str], weights: np.ndarray, intercept: float, output: str
    ) -> "LinearModel":
        return cls()._set(
            inputCols=list(columns),
            weights=weights.tolist(),
            intercept=intercept,
            outputCol=output,
        )

    def terms(self) -> dict[str, float]:
        """Return the intercept and each input column's weight."""
        weights = zip(self.getInputCols(), self.getOrDefault(self.weights))
        return {"intercept": self.getOrDefault(self.intercept), **dict(weights)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (_, intercept), *weights = self.terms().items()
        expression = " + ".join(
            [
                f"{intercept!r}D",
                *(f"{weight!r}D * {quoted(name)}" for name, weight in weights),
            ]
        )
        return dataset.withColumn(self.getOutputCol(), F.expr(expression))
