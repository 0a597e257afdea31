"""Cross-validation of the ridge penalty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.ml import splitting
from panelspark.ml.linear import Scatter
from panelspark.operators.joins import create_local_df

ALPHAS = (1, 10, 100, 1000, 10000)


def cross_validate_ridge(
    df: DataFrame,
    predictors: Sequence[str],
    label: str,
    key: str,
    alphas: Sequence[float] = ALPHAS,
    folds: int = 5,
) -> DataFrame:
    """Return one row per ``alpha``, with ``cv_rmse`` pooled over the ``n_rows`` complete rows and an ``is_best`` flag.

    Each fold's sufficient statistics are computed in a single pass, whereas ``CrossValidator`` would scan the
    table twice per fold and penalty. ``cv_rmse`` is null if there are fewer than two non-empty folds.
    """
    fold_stats = Scatter.per_group(
        df.withColumn("_fold", splitting.assign_fold(key, folds)),
        [*predictors, label],
        "_fold",
    )
    n_rows = sum(fold.n for fold in fold_stats)

    def compute_holdout_sse(test: Scatter, alpha: float) -> float:
        train = Scatter.pooled([fold for fold in fold_stats if fold is not test])
        weights = train.ridge_weights(alpha)
        return test.squared_error(weights, train.intercept(weights))

    candidates = sorted(alphas) if len(fold_stats) > 1 else []
    rmse = {
        alpha: (sum(compute_holdout_sse(fold, alpha) for fold in fold_stats) / n_rows)
        ** 0.5
        for alpha in candidates
    }
    best_alpha = min(rmse, key=rmse.get, default=None)
    rows = [(alpha, n_rows, rmse.get(alpha), alpha == best_alpha) for alpha in alphas]
    return create_local_df(
        df.sparkSession,
        rows,
        "alpha double, n_rows bigint, cv_rmse double, is_best boolean",
    )
