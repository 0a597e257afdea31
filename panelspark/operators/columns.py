"""Schema-driven projections, row filters and unions."""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from panelspark.functions.numeric import finite_or_null
from panelspark.functions.text import quoted


class MissingFieldsError(ValueError):
    """Raised when a DataFrame lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing fields: {', '.join(missing)}")
        self.missing = list(missing)


def require_fields(df: DataFrame, names: Sequence[str]) -> None:
    """Fail fast with ``MissingFieldsError`` if any of the columns is missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingFieldsError(missing)


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the columns in the given order, raising ``MissingFieldsError`` if any are missing."""
    require_fields(df, names)
    return df.select(*map(quoted, names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns that match a mapping key exactly (case-sensitive), leaving the others unchanged."""
    names = [mapping.get(name, name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names, replace whitespace with underscores and strip punctuation."""
    return rename_columns(
        df,
        {
            c: re.sub(r"\W", "", "_".join(re.split(r"\s+", c.lower())))
            for c in df.columns
        },
    )


def select_common_columns(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Select the columns common to all DataFrames from each one, in the first DataFrame's column order."""
    common_columns = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]
    return [select_fields(df, common_columns) for df in dfs]


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def drop_columns_containing(
    df: DataFrame, substring: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose name contains ``substring``, such as those derived from a target."""
    return df.select(
        *(quoted(name) for name in df.columns if substring not in name or name in keep)
    )


def _float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null; Spark would otherwise sort NaN above every number."""
    return df.withColumns(
        {name: finite_or_null(quoted(name)) for name in _float_columns(df)}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (all columns by default)."""
    float_columns = _float_columns(df)
    predicates = (
        (
            f"abs({quoted(name)}) < double('inf')"
            if name in float_columns
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in columns or df.columns
    )
    return df.where(" AND ".join(predicates))


def unpivot_with_column_index(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the ``keep`` columns, a zero-based ``column_no`` and ``value``.

    Indices are much cheaper than names as grouping and join keys; ``column_name`` maps them back to names.
    """
    array_expr = f"cast(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({array_expr}) AS (column_no, value)"
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` index to its column name."""
    return (
        F.lit(list(columns))
        .cast("array<string>")[F.col("column_no")]
        .alias("column_name")
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and ``column_name``, with the aggregates that ``build_aggs`` returns for that column.

    Aggregation runs in wide format, and only the result is unpivoted.
    """
    structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(v.alias(k) for k, v in build_aggs(column).items()),
        )
        for column in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("_records"))
        .select(*by, F.inline("_records"))
    )
