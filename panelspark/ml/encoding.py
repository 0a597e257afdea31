"""Pipeline stages that are fitted once and saved with the model, so training and serving use the same encoding."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.cleaning import fill_constant
from panelspark.operators.joins import lookup
from panelspark.operators.ordering import distinct_values

# Limit cardinality: each category adds a column to the query plan, and a row and a column to a model's matrix.
MAX_CATEGORIES = 1000


def indicator(column: str, category: str) -> Column:
    """Return 1 where the column exactly equals the category and 0 otherwise, including for nulls."""
    return F.col(column).eqNullSafe(category).cast("int")


def one_hot_encode(
    df: DataFrame, column: str, categories: Mapping[str, str]
) -> DataFrame:
    """Add an indicator column for each name-to-category entry. Any other value is encoded as all zeros."""
    return df.withColumns(
        {name: indicator(column, category) for name, category in categories.items()}
    )


def fit_categories(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values with a 1-based ``category_no`` in code point order."""
    return distinct_values(df.where(F.col(column).isNotNull()), column, "category_no")


def one_hot_encode_long(df: DataFrame, column: str, categories: DataFrame) -> DataFrame:
    """Repeat each row for every fitted category except the first, adding ``indicator_name`` and ``indicator_value``.

    The long format does not need a column per category, so cardinality is not limited.
    """
    category_numbers = F.sequence(F.lit(1), F.lit(max(1, categories.count())))
    exploded_df = df.withColumn("category_no", F.explode(category_numbers)).where(
        "category_no > 1"
    )
    joined_df = lookup(
        exploded_df,
        categories.withColumnRenamed(column, "_category"),
        ["category_no"],
        "inner",
    )
    name = F.concat(F.lit(f"{column}_"), "_category")
    value = F.col(column).eqNullSafe(F.col("_category"))
    return joined_df.select(
        *df.columns,
        name.alias("indicator_name"),
        value.cast("int").alias("indicator_value"),
    )


class CategoryEncoder(
    Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """One-hot encodes a column. Null, unseen and dropped categories are encoded as all zeros."""

    categories = Param(
        Params._dummy(),
        "categories",
        "the categories with an indicator",
        TypeConverters.toListString,
    )

    @classmethod
    def learn(
        cls, df: DataFrame, column: str, drop_first: bool = True
    ) -> "CategoryEncoder":
        """Fit on the column's distinct values in code point order, by default dropping the first as the baseline."""
        distinct_rows = (
            df.select(column)
            .where(F.col(column).isNotNull())
            .distinct()
            .limit(MAX_CATEGORIES + 1)
            .collect()
        )
        if len(distinct_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{column} has more than {MAX_CATEGORIES} categories, too many for indicators"
            )
        categories = sorted(row[0] for row in distinct_rows)
        return cls()._set(
            inputCol=column, categories=categories[1:] if drop_first else categories
        )

    def columns(self) -> dict[str, str]:
        """Map each output column to its category. Columns are numbered because categories may differ only in case."""
        return {
            f"{self.getInputCol()}_{i}": value
            for i, value in enumerate(self.getOrDefault(self.categories))
        }

    def labels(self) -> dict[str, str]:
        """Map each output column to its display name in reports, ``<column>_<category>``."""
        return {
            name: f"{self.getInputCol()}_{category}"
            for name, category in self.columns().items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return one_hot_encode(dataset, self.getInputCol(), self.columns())


class ZeroFiller(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fills nulls with 0, for models trained on zero-filled data."""

    @classmethod
    def of(cls, columns: Sequence[str]) -> "ZeroFiller":
        return cls()._set(inputCols=list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_constant(dataset, self.getInputCols())


class Formula(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a column computed from a SQL expression."""

    expression = Param(
        Params._dummy(), "expression", "the expression", TypeConverters.toString
    )

    @classmethod
    def of(cls, expression: str, output: str) -> "Formula":
        return cls()._set(expression=expression, outputCol=output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), F.expr(self.getOrDefault(self.expression))
        )


class RangeScaler(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Min-max scales a column to [0, 1] without clipping. Unlike MLlib's scaler, it has an inverse transform."""

    bounds = Param(
        Params._dummy(),
        "bounds",
        "the least and greatest value, if any",
        TypeConverters.toListFloat,
    )
    restores = Param(
        Params._dummy(),
        "restores",
        "whether to undo the scaling",
        TypeConverters.toBoolean,
    )

    @classmethod
    def learn(cls, train_df: DataFrame, column: str, output: str) -> "RangeScaler":
        """Fit the scaler to the column's minimum and maximum in the training data."""
        bounds = [
            bound
            for bound in train_df.agg(F.min(column), F.max(column)).first()
            if bound is not None
        ]
        return cls()._set(
            inputCol=column, outputCol=output, bounds=bounds, restores=False
        )

    def inverse(self, column: str, output: str) -> "RangeScaler":
        """Return a stage that converts scaled values back to the original units."""
        bounds = self.getOrDefault(self.bounds)
        return RangeScaler()._set(
            inputCol=column, outputCol=output, bounds=bounds, restores=True
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bounds = self.getOrDefault(self.bounds)
        value = F.col(self.getInputCol())
        if not bounds:
            return dataset.withColumn(self.getOutputCol(), F.lit(None).cast("double"))
        data_min = bounds[0]
        data_range = (bounds[1] - bounds[0]) or 1.0
        rescaled = (
            value * data_range + data_min
            if self.getOrDefault(self.restores)
            else (value - data_min) / data_range
        )
        return dataset.withColumn(self.getOutputCol(), rescaled)
