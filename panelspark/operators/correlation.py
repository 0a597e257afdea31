"""Pearson correlations and collinearity."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import quoted
from panelspark.operators.columns import drop_incomplete
from panelspark.operators.moments import pairwise_moments

CORRELATION_THRESHOLD = 0.6

# Unit-norm columns are treated as linearly dependent if their Gram matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-12


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    against: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``pearson_r`` per group and ordered column pair, over the ``n_pairs`` pairwise-complete rows.

    The correlation is null if there are fewer than two such rows or either column is constant across them.
    """
    r_expr = "greatest(-1D, least(1D, products / (sqrt(squares_a) * sqrt(squares_b))))"
    return pairwise_moments(df, columns, by, against).selectExpr(
        *map(quoted, by),
        "column_a",
        "column_b",
        "n_pairs",
        f"CASE WHEN squares_a > 0 AND squares_b > 0 THEN if(column_a = column_b, 1D, {r_expr}) END AS pearson_r",
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Return pairs of distinct columns whose absolute correlation exceeds the threshold, in both orders."""
    is_correlated = (F.col("column_a") < F.col("column_b")) & (
        F.abs("pearson_r") > threshold
    )
    return (
        correlation_matrix(df, columns)
        .where(is_correlated)
        .selectExpr(
            "stack(2, column_a, column_b, column_b, column_a) AS (column_a, column_b)",
            "pearson_r",
        )
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each ``feature`` with ``abs_corr``, its absolute correlation with the target."""
    corr_df = correlation_matrix(df, columns, against=[target])
    return corr_df.select(
        F.col("column_a").alias("feature"), F.abs("pearson_r").alias("abs_corr")
    )


def variance_inflation(
    df: DataFrame, predictors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``vif`` and ``vif_tolerance`` per group, regressing each predictor on the others with no intercept.

    All regressions are derived from one Gram matrix per group, summed over the ``n_rows`` complete rows. Both
    metrics are rounded to three decimal places, and are null for a group whose predictors are linearly dependent.
    """
    k = len(predictors)

    @F.arrow_udf("array<double>")
    def compute_vifs(grams: pa.Array) -> pa.Array:
        matrices = grams.flatten().to_numpy(zero_copy_only=False).reshape(-1, k, k)
        return pa.array(
            [_inflation_factors(gram) for gram in matrices], pa.list_(pa.float64())
        )

    gram_exprs = (
        f"sum(double({quoted(min(a, b))}) * {quoted(max(a, b))})"
        for a in predictors
        for b in predictors
    )
    gram_df = (
        drop_incomplete(df, predictors)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({', '.join(gram_exprs)})").alias("gram"),
        )
    )
    vif_df = gram_df.select(
        *by, "n_rows", F.posexplode_outer(compute_vifs("gram")).alias("place", "vif")
    )
    return vif_df.select(
        *by,
        F.lit(list(predictors))[F.col("place")].alias("column_name"),
        "n_rows",
        F.bround("vif", 3).alias("vif"),
        F.bround(1 / F.col("vif"), 3).alias("vif_tolerance"),
    )


def _inflation_factors(gram: np.ndarray) -> list[float | None]:
    norms = np.sqrt(np.diag(gram))
    if np.isfinite(gram).all() and norms.all():
        normalized_gram = gram / np.outer(norms, norms)
        if np.linalg.eigvalsh(normalized_gram)[0] > SINGULARITY_TOLERANCE:
            return np.diag(np.linalg.inv(normalized_gram)).tolist()
    return [None] * len(gram)
