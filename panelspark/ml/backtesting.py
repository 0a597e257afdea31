"""Walk-forward validation: each period is predicted by a model trained on all earlier periods."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import quoted
from panelspark.ml.encoding import CategoryEncoder
from panelspark.ml.linear import Scatter
from panelspark.operators.joins import join_group_stats, create_local_df
from panelspark.schema import PREDICTION


def walk_forward_ridge(
    df: DataFrame,
    features: Sequence[str],
    category: str,
    label: str,
    period: str,
    alpha: float = 1.0,
) -> DataFrame:
    """Return the complete rows after the first period, with a ridge prediction and the training size ``n_train``.

    Each period's model is trained on an expanding window of all earlier periods. It one-hot encodes only the
    categories in that window, dropping the first in code point order, so no future data leaks into it. A single pass
    aggregates each period into a scatter matrix, from which all models are fitted; the number of periods should be
    in the thousands at most.
    """
    encoder = CategoryEncoder.learn(df, category, drop_first=False)
    encoded_df = encoder.transform(df)
    predictors = [*features, *encoder.columns()]
    scatters = Scatter.by_group(encoded_df, [*predictors, label], period)
    cumulative_scatters = accumulate(
        scatters.values(), lambda acc, scatter: Scatter.pooled([acc, scatter])
    )
    models = [
        (test_period, train_scatter.n, *_fit_ridge(train_scatter, len(features), alpha))
        for test_period, train_scatter in zip([*scatters][1:], cumulative_scatters)
    ]
    schema = f"{quoted(period)} {dict(df.dtypes)[period]}, n_train bigint, _intercept double, _weights array<double>"

    terms = (f"_weights[{i}] * {quoted(name)}" for i, name in enumerate(predictors))
    joined_df = join_group_stats(
        encoded_df, create_local_df(df.sparkSession, models, schema), [period], "inner"
    )
    return joined_df.select(
        *df.columns,
        "n_train",
        F.expr(" + ".join(["_intercept", *terms])).alias(PREDICTION),
    )


def _fit_ridge(
    train_scatter: Scatter, n_features: int, alpha: float
) -> tuple[float, list[float]]:
    """Return the intercept and weights. The baseline category and unseen categories get a weight of 0."""
    seen_categories = n_features + np.flatnonzero(
        train_scatter.means[n_features:-1] > 0
    )
    active_predictors = [*range(n_features), *seen_categories[1:]]
    weights = np.zeros(len(train_scatter.means) - 1)
    weights[active_predictors] = train_scatter.of_predictors(
        active_predictors
    ).ridge_weights(alpha)
    return train_scatter.intercept(weights), weights.tolist()
