"""Regressors, with hyperparameters that follow their textbook definitions.

A learner takes a ``TrainingSet`` and returns the fitted pipeline stages that compute the prediction from the predictors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import GeneralizedLinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.ml.boosting import fit_boosted_trees
from panelspark.ml.deep_forest import DeepForest, fit_forest
from panelspark.ml.encoding import Formula, RangeScaler
from panelspark.ml.linear import LinearModel, Scatter, UnfinishedFitError
from panelspark.ml.splitting import SEED
from panelspark.ml.training_set import TrainingSet
from panelspark.schema import PREDICTION
from panelspark.session import run_concurrently

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Up to this depth, a forest fits on one machine regardless of the training set size.
SHALLOW_DEPTH = 8
TREE_GROUP_HISTOGRAM_MB = 64
LOGIT_TOLERANCE = 1e-6


class Learner(Protocol):
    """A regressor and its hyperparameters."""

    def fit(self, training: TrainingSet) -> list[Transformer]:
        """Fit on the training set and return the fitted pipeline stages."""


@runtime_checkable
class TreeLearner(Learner, Protocol):
    """A learner whose models provide feature importances."""

    def importances(
        self, training: TrainingSet, model: Transformer
    ) -> dict[str, float]:
        """Return each predictor's share of the training error reduction. ``model`` is the last fitted stage."""


def _build_linear_stages(
    training: TrainingSet, weights: np.ndarray
) -> list[Transformer]:
    return [
        LinearModel.of(
            training.predictors,
            weights,
            training.scatter.intercept(weights),
            PREDICTION,
        )
    ]


def _normalise_importances(
    training: TrainingSet, gains: np.ndarray
) -> dict[str, float]:
    importances = gains / (gains.sum() or 1.0)
    return dict.fromkeys(training.predictors, 0.0) | dict(
        zip(training.assembler.getInputCols(), importances.tolist())
    )


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept, equivalent to a Gaussian GLM with the identity link."""

    def fit(self, training: TrainingSet) -> list[Transformer]:
        return _build_linear_stages(training, training.scatter.ridge_weights(0.0))


@dataclass(frozen=True)
class Ridge:
    """Minimises ``SSE + alpha * sum(w ** 2)`` on unscaled predictors."""

    alpha: float = 1.0

    def fit(self, training: TrainingSet) -> list[Transformer]:
        return _build_linear_stages(
            training, training.scatter.ridge_weights(self.alpha)
        )


@dataclass(frozen=True)
class Lasso:
    """Minimises ``SSE / (2 * n) + alpha * sum(abs(w))`` on unscaled predictors."""

    alpha: float = 0.1

    def fit(self, training: TrainingSet) -> list[Transformer]:
        return _build_linear_stages(
            training, training.scatter.lasso_weights(self.alpha)
        )


@dataclass(frozen=True)
class FractionalLogit:
    """A logit model of the min-max-scaled label, whose predictions stay within the training range.

    Raises ``UnfinishedFitError`` if the log-likelihood is not within ``LOGIT_TOLERANCE`` of its optimum after ``steps``
    Newton iterations.
    """

    steps: int = 50

    def fit(self, training: TrainingSet) -> list[Transformer]:
        if not training.extent.label_variance:
            return LeastSquares().fit(training)
        scaler = RangeScaler.learn(training.vectors(), "label", "share")
        regression = GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            labelCol="share",
            predictionCol=PREDICTION,
            tol=1e-8,
            maxIter=self.steps,
        )
        model = regression.fit(scaler.transform(training.vectors()))
        predictions_df = model.transform(
            scaler.transform(training.assembler.transform(training.rows))
        )
        if (
            not (
                optimality_gap := _squared_newton_decrement(
                    predictions_df, training.extent.varying
                )
            )
            <= LOGIT_TOLERANCE
        ):
            raise UnfinishedFitError(
                f"After {self.steps} steps, the logit fit could still gain about {optimality_gap:.3g}"
            )
        return [training.assembler, model, scaler.inverse(PREDICTION, PREDICTION)]


def _squared_newton_decrement(
    predictions_df: DataFrame, predictors: Sequence[str]
) -> float:
    """Compute the squared Newton decrement, which bounds the remaining log-likelihood gain near the optimum."""
    probability = F.col(PREDICTION)
    sqrt_weight = F.sqrt(F.greatest(probability * (1 - probability), F.lit(1e-30)))
    weighted_cols = [
        sqrt_weight,
        *(sqrt_weight * F.col(name) for name in predictors),
        (F.col("share") - probability) / sqrt_weight,
    ]
    names = [f"column_{i}" for i in range(len(weighted_cols))]
    (scatter,) = Scatter.per_group(
        predictions_df.select(F.lit(0), *weighted_cols).toDF("_all", *names),
        names,
        "_all",
    )
    uncentred = scatter._replace(
        products=scatter.products + scatter.n * np.outer(scatter.means, scatter.means)
    )
    return float(uncentred.ridge_weights(0.0) @ uncentred.products[:-1, -1])


@dataclass(frozen=True)
class RandomForest:
    """Averages fully grown trees fitted on bootstrap samples, considering every predictor at each split.

    The size of a deep tree scales with the row count, so deep forests are stored as a table; see ``deep_forest``.
    Shallow forests use MLlib. In both cases, the trees are split into at least ``groves`` groups that are trained
    concurrently on rows distributed across the executors.
    """

    trees: int = 100
    depth: int = MAX_TREE_DEPTH
    min_leaf_rows: int = 1
    seed: int = SEED
    groves: int = 8

    def fit(self, training: TrainingSet) -> list[Transformer]:
        """Fit the forest. The last returned stage is a pipeline that applies the trees and averages their output."""
        fit_stages = (
            self._grow_deep if self.depth > SHALLOW_DEPTH else self._grow_shallow
        )
        return [training.assembler, PipelineModel(fit_stages(training))]

    def importances(
        self, training: TrainingSet, model: Transformer
    ) -> dict[str, float]:
        if isinstance(forest := model.stages[0], DeepForest):
            return _normalise_importances(
                training, np.array(forest.getOrDefault(forest.shares))
            )
        return _normalise_importances(
            training,
            sum(
                stage.getNumTrees * stage.featureImportances.toArray()
                for stage in model.stages[:-1]
            ),
        )

    def _grow_deep(self, training: TrainingSet) -> list[Transformer]:
        group_size, (label_min, label_max) = (
            math.ceil(self.trees / self.groves),
            training.extent.label_range,
        )
        forest = fit_forest(
            training,
            self.trees,
            self.depth,
            self.min_leaf_rows,
            self.seed,
            group_size,
            "_votes",
        )
        # Clip the mean, since rounding error could push it outside the label range.
        return [
            forest,
            Formula.of(
                f"least(greatest(_votes / {self.trees}, {label_min!r}D), {label_max!r}D)",
                PREDICTION,
            ),
        ]

    def _grow_shallow(self, training: TrainingSet) -> list[Transformer]:
        vectors_df = training.vectors()
        group_sizes = np.bincount(np.arange(self.trees) % self.groves)
        # MLlib adds the partition index to the seed, so consecutive seeds would share random streams.
        seeds = (
            np.random.SeedSequence(self.seed).generate_state(len(group_sizes)).tolist()
        )
        outputs = [f"_grove_{i}" for i in range(len(group_sizes))]
        fit_tasks = (
            partial(self._grove(*params).fit, vectors_df)
            for params in zip(group_sizes.tolist(), seeds, outputs)
        )
        # Average the differences from the first group to avoid rounding error when all groups predict the same value.
        weighted_diffs = " + ".join(
            f"{size} * ({output} - {outputs[0]})"
            for size, output in zip(group_sizes, outputs)
        )
        mean_stage = Formula.of(
            f"{outputs[0]} + ({weighted_diffs}) / {self.trees}", PREDICTION
        )
        return [*run_concurrently(vectors_df.sparkSession, *fit_tasks), mean_stage]

    def _grove(self, n_trees: int, seed: int, output: str) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            # Cache each row's node IDs to avoid sending the partially built trees with every task.
            cacheNodeIds=True,
            maxMemoryInMB=TREE_GROUP_HISTOGRAM_MB,
            seed=seed,
            predictionCol=output,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with squared error loss. The learning rate is not applied to the first tree."""

    trees: int
    rate: float
    depth: int = 6
    min_leaf_rows: int = 1
    bins: int = 32
    seed: int = SEED

    def fit(self, training: TrainingSet) -> list[Transformer]:
        params = (
            self.trees,
            self.rate,
            self.depth,
            self.min_leaf_rows,
            self.bins,
            self.seed,
        )
        return [training.assembler, fit_boosted_trees(training, *params, PREDICTION)]

    @staticmethod
    def mean_squared_errors(training: TrainingSet, model: Transformer) -> list[float]:
        """Return the training MSE after each tree, as recorded during fitting."""
        return model.getOrDefault(model.errors)

    def importances(
        self, training: TrainingSet, model: Transformer
    ) -> dict[str, float]:
        return _normalise_importances(
            training, np.array(model.getOrDefault(model.gains))
        )


# The ten models of the training job. Identical learners are fitted only once.
LEARNERS: dict[str, Learner] = {
    "least_squares": LeastSquares(),
    "gaussian_glm": LeastSquares(),
    "ridge": Ridge(alpha=1.0),
    "lasso": Lasso(alpha=0.1),
    "fractional_logit": FractionalLogit(),
    "forest": RandomForest(trees=100),
    "boosted_fast": BoostedTrees(trees=100, rate=0.3),
    "boosted_served": BoostedTrees(trees=500, rate=0.05),
    "boosted_min_leaf": BoostedTrees(trees=100, rate=0.05, min_leaf_rows=20, bins=255),
    "boosted_hist": BoostedTrees(trees=100, rate=0.05, min_leaf_rows=20, bins=255),
}
