"""Fitted models that include their feature encoding, and the experiment that trains them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Imputer, ImputerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.ml import splitting
from panelspark.ml.encoding import CategoryEncoder, ZeroFiller
from panelspark.ml.learners import BoostedTrees, Learner, TreeLearner
from panelspark.ml.symmetric_trees import MissingModelError, SymmetricTrees
from panelspark.ml.training_set import TrainingSet
from panelspark.operators.columns import drop_incomplete, select_fields
from panelspark.operators.joins import create_local_df
from panelspark.schema import FIELDS, PREDICTION, TARGET
from panelspark.session import run_concurrently
from panelspark.sources.files import SharedPath


class Scorer(Protocol):
    """Interface for models that the scoring jobs can serve."""

    @property
    def fields(self) -> Sequence[str]:
        """The fields expected in each message: the model inputs and the actual score."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction column to a batch or streaming DataFrame."""


@dataclass(frozen=True)
class FittedModel:
    """An MLlib pipeline that computes the prediction from raw fields."""

    pipeline: PipelineModel

    def score(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add the prediction column, preserving the original input values even where the pipeline imputes them."""
        scored_df = self.pipeline.transform(
            df.withColumn("_given", F.struct(*df.columns)).drop(PREDICTION)
        )
        return scored_df.select("_given.*", F.col(PREDICTION).alias(output))

    @property
    def fields(self) -> list[str]:
        """The required fields. Saved models take their numeric inputs from the imputer stage; others use ``FIELDS``."""
        first_stage = self.pipeline.stages[0]
        is_imputer = isinstance(first_stage, (ImputerModel, ZeroFiller))
        required = (
            [*first_stage.getInputCols(), "continent", TARGET] if is_imputer else FIELDS
        )
        return [
            name for name in dict.fromkeys([*FIELDS, *required]) if name in required
        ]

    @property
    def last_stage(self) -> Transformer:
        """The final pipeline stage, such as the linear model or tree ensemble."""
        return self.pipeline.stages[-1]


def load_model(spark: SparkSession, path: str) -> Scorer:
    """Load a saved pipeline or a table of symmetric trees. Raises ``MissingModelError`` if the path does not exist."""
    location = SharedPath(spark, path)
    if not location.exists():
        raise MissingModelError(f"No model at {path}")
    if not location.is_file() and "stages" in location.names():
        return FittedModel(PipelineModel.load(path))
    return SymmetricTrees(spark.read.parquet(path))


class Experiment:
    """The encoding and train/test split of a feature set's complete rows, shared by all models being compared."""

    def __init__(
        self,
        features: DataFrame,
        fields: Sequence[str] = FIELDS,
        key: str = "row_id",
        label: str = TARGET,
        category: str = "continent",
    ):
        self.spark = features.sparkSession
        self.key = key
        self.label = label
        complete_df = drop_incomplete(select_fields(features, [key, *fields]))
        self.rows = complete_df.withColumn("is_test", splitting.is_test(key))
        self.train_rows, self.test_rows = self.rows.where(
            "NOT is_test"
        ), self.rows.where("is_test")
        self.encoder = CategoryEncoder.learn(complete_df, category)
        self.numeric = [name for name in fields if name not in (label, category)]
        self.labels = {name: name for name in self.numeric} | self.encoder.labels()
        self.training = TrainingSet(
            self.encoder.transform(self.train_rows), list(self.labels), label, key
        )

    def fit(self, learner: Learner) -> FittedModel:
        """Fit one learner on the training rows."""
        return FittedModel(PipelineModel([self.encoder, *learner.fit(self.training)]))

    def fit_all(self, learners: Mapping[str, Learner]) -> dict[str, FittedModel]:
        """Fit the learners concurrently, since each leaves the cluster idle between its passes."""
        unique_learners = list(dict.fromkeys(learners.values()))
        models = dict(
            zip(
                unique_learners,
                run_concurrently(
                    self.spark,
                    *(partial(self.fit, learner) for learner in unique_learners),
                ),
            )
        )
        return {name: models[learner] for name, learner in learners.items()}

    def save(
        self, model: FittedModel, path: str, filler: ZeroFiller | None = None
    ) -> FittedModel:
        """Save a model for serving and return the reloaded copy. By default, nulls are imputed with training medians."""
        imputer = Imputer(
            strategy="median", inputCols=self.numeric, outputCols=self.numeric
        )
        PipelineModel(
            [filler or imputer.fit(self.train_rows), *model.pipeline.stages]
        ).save(path)
        return FittedModel(PipelineModel.load(path))

    def coefficients(self, model: FittedModel) -> DataFrame:
        """Return a linear model's ``coefficient`` per ``term`` in the predictors' original units, including zeros."""
        terms = [
            (self.labels.get(name, name), value)
            for name, value in model.last_stage.terms().items()
        ]
        return create_local_df(self.spark, terms, "term string, coefficient double")

    def importances(self, learner: TreeLearner, model: FittedModel) -> DataFrame:
        """Return each ``feature``'s ``importance``: its share of a tree model's error reduction."""
        importances = learner.importances(self.training, model.last_stage)
        rows = [
            (self.labels[name], importance) for name, importance in importances.items()
        ]
        return create_local_df(self.spark, rows, "feature string, importance double")

    def learning_curve(self, model: FittedModel) -> DataFrame:
        """Return a boosted model's ``train_rmse`` for each value of ``n_trees``."""
        errors = BoostedTrees.mean_squared_errors(self.training, model.last_stage)
        points = [(n_trees, mse**0.5) for n_trees, mse in enumerate(errors, start=1)]
        return create_local_df(self.spark, points, "n_trees int, train_rmse double")
