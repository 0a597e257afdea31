"""Feature engineering pipelines for serving, training and feature selection.

Serving and training derive the same fields but preprocess the data differently. Serving imputes trust with the
global median, leaves outliers unchanged and drops incomplete rows. Training cleans the data per year and keeps
every row, filling remaining nulls with zero. ``train_serve_skew`` measures the resulting skew.
"""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import mean, product, smoothed_ratio, sample_std
from panelspark.operators.cleaning import (
    impute_and_replace_outliers,
    fill_constant,
    impute_median,
)
from panelspark.operators.columns import drop_incomplete
from panelspark.operators.features import (
    add_products,
    add_ratios,
    group_statistics,
    product_name,
)
from panelspark.operators.history import (
    CHANGE_SUFFIX,
    LAG_SUFFIX,
    Statistic,
    TimelineSpec,
    add_diff_features,
    add_history_features,
)
from panelspark.operators.joins import join_group_stats
from panelspark.schema import FEATURES, FIELDS, MEASURES, NUMERIC_COLUMNS, TARGET, YEAR
from panelspark.session import run_concurrently

# Smoothing terms added to the denominator of ratio features.
SERVING_EPSILON = 1e-6
TRAINING_EPSILON = 1e-5

LAGGED_COLUMNS = ("economy", "health", "family", "freedom")
RATIO_PAIRS = (("economy", "health"), ("freedom", "trust"), ("family", "generosity"))

CONTINENT_COLUMNS = (
    "continent_economy_mean",
    "continent_economy_std",
    "continent_health_median",
    "continent_happiness_mean",
)
COUNTRY_STATISTICS = {
    "country_happiness_mean": Statistic(mean, TARGET),
    "country_happiness_std": Statistic(sample_std, TARGET),
    "country_trust_std": Statistic(sample_std, "trust"),
    "country_economy_mean": Statistic(mean, "economy"),
}
HISTORY_COLUMNS = tuple(
    name + suffix for suffix in ("", LAG_SUFFIX, CHANGE_SUFFIX) for name in MEASURES
)
CANDIDATE_COLUMNS = (
    *HISTORY_COLUMNS,
    *(f"{a}_{b}_ratio" for a, b in RATIO_PAIRS),
    *CONTINENT_COLUMNS,
    *COUNTRY_STATISTICS,
)


def country_timeline(key: str) -> TimelineSpec:
    """Return a timeline spec partitioned by country and ordered by year, with ``key`` as the tiebreaker."""
    return TimelineSpec("country", YEAR, key)


def clean_for_serving(panel: DataFrame, prefix: str = "") -> DataFrame:
    """Impute missing trust values with the median across all years."""
    return impute_median(panel, [f"{prefix}trust"])


def clean_for_training(panel: DataFrame) -> DataFrame:
    """Impute missing trust values, then replace each measure's outliers, using per-year medians."""
    return impute_and_replace_outliers(panel, MEASURES, [YEAR], impute=["trust"])


def serving_features(
    cleaned_df: DataFrame, key: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build serving features from a cleaned panel with continents, dropping incomplete rows and each country's first row."""
    features_df = _add_country_history(cleaned_df, key, [""]).withColumns(
        _interaction_features("", SERVING_EPSILON)
    )
    return drop_incomplete(features_df, [*NUMERIC_COLUMNS, *FEATURES]).select(
        key, *passthrough_columns, "country", YEAR, *FIELDS
    )


def training_features(cleaned_df: DataFrame, key: str) -> DataFrame:
    """Build training features for every row of a cleaned panel with continents."""
    history_df = _add_country_history(fill_constant(cleaned_df, MEASURES), key, [""])
    return (
        _fill_null_lags(history_df)
        .withColumns(_interaction_features("", TRAINING_EPSILON))
        .select(key, *FIELDS)
    )


def point_in_time_features(panel: DataFrame, key: str) -> DataFrame:
    """Build features for each complete row of a panel with continents, as of the end of that row's year.

    Cleaning is skipped to preserve the actual scores, and country means exclude later years.
    """
    history_df = add_history_features(
        panel,
        country_timeline(key),
        LAGGED_COLUMNS,
        means_so_far={"country_economy_mean": "economy"},
    )
    features_df = _fill_null_lags(history_df).withColumns(
        _interaction_features("", TRAINING_EPSILON)
    )
    return drop_incomplete(features_df, [TARGET, *FEATURES]).select(
        key, "country", YEAR, *FIELDS
    )


def training_and_serving_features(panel: DataFrame, key: str) -> DataFrame:
    """Build training features and ``served_<feature>`` columns in one shuffle, for the rows that serving keeps."""
    serving_prefix = "served_"
    combined_df = panel.withColumns(
        {serving_prefix + name: F.col(name) for name in NUMERIC_COLUMNS}
    )
    cleaned_df = fill_constant(
        clean_for_training(clean_for_serving(combined_df, serving_prefix)), MEASURES
    )
    features_df = _fill_null_lags(
        _add_country_history(cleaned_df, key, ["", serving_prefix])
    ).withColumns(
        _interaction_features("", TRAINING_EPSILON)
        | _interaction_features(serving_prefix, SERVING_EPSILON)
    )
    return drop_incomplete(
        features_df, [serving_prefix + name for name in (*NUMERIC_COLUMNS, *FEATURES)]
    )


def _add_country_history(
    panel: DataFrame, key: str, prefixes: Sequence[str]
) -> DataFrame:
    lag_columns = [prefix + name for prefix in prefixes for name in LAGGED_COLUMNS]
    means = {
        f"{prefix}country_economy_mean": Statistic(mean, f"{prefix}economy")
        for prefix in prefixes
    }
    return add_history_features(panel, country_timeline(key), lag_columns, means)


def _fill_null_lags(history_df: DataFrame) -> DataFrame:
    return fill_constant(history_df, [name + LAG_SUFFIX for name in LAGGED_COLUMNS])


def _interaction_features(prefix: str, epsilon: float) -> dict[str, Column]:
    """Return the product and ratio feature expressions, applying ``prefix`` to input and output column names."""
    product_pairs = (
        ("health", "economy"),
        ("health", "country_economy_mean"),
        ("economy_t1", "health_t1"),
        ("family_t1", "freedom_t1"),
    )
    ratio_pairs = (("economy", "health"), ("family", "generosity"))
    return {
        f"{prefix}{a}_x_{b}": product(prefix + a, prefix + b) for a, b in product_pairs
    } | {
        f"{prefix}{a}_{b}_ratio": smoothed_ratio(prefix + a, prefix + b, epsilon)
        for a, b in ratio_pairs
    }


def continent_statistics(panel: DataFrame) -> DataFrame:
    """Aggregate economy, health and target statistics per continent across all years."""
    statistics = {
        "continent_economy_mean": Statistic(mean, "economy"),
        "continent_economy_std": Statistic(sample_std, "economy"),
        "continent_happiness_mean": Statistic(mean, TARGET),
    }
    summary_df = group_statistics(
        panel, "continent", statistics, {"continent_health_median": "health"}
    )
    return summary_df.select("continent", "n_rows", *CONTINENT_COLUMNS)


def candidate_features(
    panel: DataFrame, key: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the 32 candidate features from a panel with continents: measures, lags, diffs, ratios and group statistics.

    Null measures, lags and diffs are filled with 0 before the ratios and statistics are computed.
    """
    statistics = {
        name: Statistic(agg_func, F.coalesce(column, F.lit(0.0)))
        for name, (agg_func, column) in COUNTRY_STATISTICS.items()
    }
    history_df, continent_stats_df = run_concurrently(
        panel.sparkSession,
        lambda: add_history_features(
            panel, country_timeline(key), MEASURES, statistics
        ),
        lambda: continent_statistics(fill_constant(panel, MEASURES)),
    )
    features_df = add_ratios(
        fill_constant(add_diff_features(history_df, MEASURES), HISTORY_COLUMNS),
        RATIO_PAIRS,
        TRAINING_EPSILON,
    )
    joined_df = join_group_stats(features_df, continent_stats_df, ["continent"])
    return joined_df.select(
        key, *passthrough_columns, "country", YEAR, "continent", *CANDIDATE_COLUMNS
    )


def selected_features(
    panel: DataFrame,
    key: str,
    fields: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``candidate_features`` plus any pairwise products of candidates named in ``fields``."""
    pairs = [
        pair
        for pair in permutations(CANDIDATE_COLUMNS, 2)
        if product_name(*pair) in fields
    ]
    return add_products(candidate_features(panel, key, passthrough_columns), pairs)
