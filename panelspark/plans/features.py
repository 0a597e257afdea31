"""Feature tables derived from the stored panel, and the preparation job over the yearly files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import greatest, mean
from panelspark.operators.cleaning import fill_constant
from panelspark.operators.columns import (
    column_name,
    drop_columns_containing,
    unpivot_with_column_index,
    aggregate_per_column,
)
from panelspark.operators.correlation import correlated_pairs
from panelspark.operators.features import (
    add_products,
    add_ratios,
    group_statistics,
    learn_interactions,
    product_name,
)
from panelspark.operators.history import (
    CHANGE_SUFFIX,
    LAG_SUFFIX,
    Statistic,
    add_diff_features,
    add_history_features,
)
from panelspark.operators.joins import join_group_stats, lookup
from panelspark.plans import recipes
from panelspark.plans.countries import (
    add_continent,
    join_country_lookup,
    build_country_lookup,
    read_continents,
    read_country_register,
)
from panelspark.plans.ingestion import load_report_panel
from panelspark.schema import FEATURES, FIELDS, MEASURES, TARGET, YEAR
from panelspark.session import run_concurrently
from panelspark.sources.csv_files import read_feature_set, write_feature_sets
from panelspark.sources.keyed_table import KeyedTable, MergeRule, ParquetTable
from panelspark.sources.tables import fill_unknown_label, read_feature_rows, read_panel
from panelspark.workspace import (
    checkpoint,
    new_scratch_path,
    write_and_read_back,
    require_empty_folder,
)

# Training and serving values within this absolute tolerance are considered equal.
SKEW_TOLERANCE = 1e-9

_TIMELINE = recipes.country_timeline("row_id")
_INCREMENTAL_INPUTS = ("row_id", "country", YEAR, "economy", "health")


def read_panel_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored panel and add continents from the training mapping, by exact match on the raw country name."""
    continents_df = read_continents(spark, data_dir, for_training=True)
    return fill_unknown_label(
        add_continent(read_panel(spark, data_dir), continents_df, for_reuse=True)
    )


def load_clean_reports(
    spark: SparkSession, data_dir: str, output_dir: str, for_training: bool
) -> DataFrame:
    """Load the yearly files and apply ``clean_reports``."""
    return clean_reports(
        load_report_panel(spark, data_dir, output_dir), data_dir, for_training
    )


def clean_reports(panel_df: DataFrame, data_dir: str, for_training: bool) -> DataFrame:
    """Clean loaded reports for training or serving, resolve their country names and add continents."""
    spark = panel_df.sparkSession
    cleaned_df, country_lookup_df = run_concurrently(
        spark,
        lambda: (
            recipes.clean_for_training(panel_df)
            if for_training
            else recipes.clean_for_serving(panel_df)
        ),
        lambda: build_country_lookup(
            panel_df,
            read_country_register(spark, data_dir),
            read_continents(spark, data_dir, for_training),
        ),
    )
    return join_country_lookup(cleaned_df, country_lookup_df)


def build_training_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preparation job: build the two CSV training sets from the yearly files, overwriting them on rerun."""
    output_path = output_dir or new_scratch_path(spark)
    panel_df = load_clean_reports(spark, data_dir, output_path, for_training=True)
    features_df = checkpoint(recipes.training_features(panel_df, "line_id"))
    write_feature_sets(features_df, output_path)
    return features_df


def export_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored feature rows to two CSV directories, then read back and return the alternative set."""
    output_path = output_dir or new_scratch_path(spark)
    write_feature_sets(read_feature_rows(spark, data_dir), output_path)
    return read_feature_set(spark, f"{output_path}/alternative", FIELDS)


def panel_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving fields for every complete panel row except each country's first."""
    cleaned_df = recipes.clean_for_serving(read_panel(spark, data_dir))
    with_continent_df = add_continent(
        cleaned_df, read_continents(spark, data_dir), for_reuse=True
    )
    return recipes.serving_features(fill_unknown_label(with_continent_df), "row_id")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with the year and measures of its country's previous row."""
    lagged_df = add_history_features(
        fill_unknown_label(read_panel(spark, data_dir)), _TIMELINE, [YEAR, *MEASURES]
    )
    previous_year = F.col(YEAR + LAG_SUFFIX).alias("previous_year")
    return lagged_df.select(
        "row_id",
        "country",
        YEAR,
        previous_year,
        *(name + LAG_SUFFIX for name in MEASURES),
    )


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's change since the country's previous row, filling nulls with 0."""
    change_cols = [name + CHANGE_SUFFIX for name in MEASURES]
    lagged_df = add_history_features(
        fill_unknown_label(read_panel(spark, data_dir)), _TIMELINE, MEASURES
    )
    return fill_constant(add_diff_features(lagged_df, MEASURES), change_cols).select(
        "row_id", "country", YEAR, *change_cols
    )


def product_and_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-level product and ratio features."""
    panel_df = read_panel(spark, data_dir)
    features_df = add_ratios(
        add_products(panel_df, [("health", "economy")]),
        recipes.RATIO_PAIRS,
        recipes.TRAINING_EPSILON,
    )
    return features_df.select("row_id", *features_df.columns[len(panel_df.columns) :])


def continent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate economy, health and the target per continent, over all years."""
    return recipes.continent_statistics(read_panel_with_continent(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per country: the target's average and variability, the variability of trust, and mean economy."""
    return group_statistics(
        fill_unknown_label(read_panel(spark, data_dir)),
        "country",
        recipes.COUNTRY_STATISTICS,
    )


def attach_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with its continent-level and country-level statistics."""
    panel_df = read_panel_with_continent(spark, data_dir)
    with_country_stats_df = add_history_features(
        panel_df, _TIMELINE, statistics=recipes.COUNTRY_STATISTICS
    )
    enriched_df = join_group_stats(
        with_country_stats_df, recipes.continent_statistics(panel_df), ["continent"]
    )
    return enriched_df.select(
        "row_id",
        "country",
        "continent",
        *recipes.CONTINENT_COLUMNS,
        *recipes.COUNTRY_STATISTICS,
    )


def wide_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the candidate features partitioned by year, excluding the target's own lag and change."""
    candidates_df = recipes.candidate_features(
        read_panel_with_continent(spark, data_dir), "row_id"
    )
    path = f"{require_empty_folder(spark, output_dir)}/candidate_features"
    return write_and_read_back(
        drop_columns_containing(candidates_df, TARGET, keep=[TARGET]), path, [YEAR]
    )


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly correlated pairs of candidate features across the whole panel."""
    candidates_df = recipes.candidate_features(
        read_panel_with_continent(spark, data_dir), "row_id"
    )
    return correlated_pairs(candidates_df, recipes.CANDIDATE_COLUMNS)


def correlated_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel with the products of its correlated non-target measures, and return them in long format."""
    panel_df = read_panel(spark, data_dir)
    pairs = learn_interactions(panel_df, [name for name in MEASURES if name != TARGET])
    stored_df = write_and_read_back(
        add_products(panel_df, pairs),
        f"{require_empty_folder(spark, output_dir)}/panel_with_interactions",
        [YEAR],
    )
    product_cols = [product_name(*pair) for pair in pairs]
    long_df = unpivot_with_column_index(
        stored_df, product_cols, keep=["row_id"]
    ).select("row_id", column_name(product_cols), "value")
    return long_df.toDF("row_id", "feature", "feature_value")


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per feature by comparing both values on the same rows."""

    def build_skew_aggs(feature: str) -> dict[str, Column]:
        abs_diff = F.abs(F.col(feature) - F.col(f"served_{feature}"))
        return {
            "n_compared": F.count(abs_diff),
            "n_different": F.count_if(abs_diff > SKEW_TOLERANCE),
            "mean_abs_diff": F.avg(abs_diff),
            "max_abs_diff": F.max(abs_diff),
        }

    comparison_df = recipes.training_and_serving_features(
        fill_unknown_label(read_panel(spark, data_dir)), "row_id"
    )
    return aggregate_per_column(
        comparison_df, FEATURES, [], build_skew_aggs
    ).withColumnRenamed("column_name", "feature")


def merge_panel_rows(table: KeyedTable, updates_df: DataFrame) -> None:
    """Upsert new or late-arriving panel rows into a feature table, recomputing only the affected countries."""
    affected_df = lookup(
        table.read(),
        checkpoint(updates_df.select("country").distinct()),
        ["country"],
        "inner",
    )
    retained_df = affected_df.join(updates_df.select("row_id"), "row_id", "left_anti")
    history_df = checkpoint(
        retained_df.select(*_INCREMENTAL_INPUTS).union(
            updates_df.select(*_INCREMENTAL_INPUTS)
        )
    )
    table.upsert(_build_incremental_features(history_df))


def _build_incremental_features(df: DataFrame) -> DataFrame:
    statistics = {
        "country_economy_mean": Statistic(mean, "economy"),
        "country_last_year": Statistic(greatest, YEAR),
    }
    history_df = add_history_features(
        df.select(*_INCREMENTAL_INPUTS), _TIMELINE, ["economy", "health"], statistics
    )
    features_df = add_products(
        history_df, [("economy_t1", "health_t1"), ("health", "country_economy_mean")]
    )
    return features_df.drop("economy_t1", "health_t1")


def refresh_features_for_new_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the panel's latest year, and any other years newer than the table's last, into the feature table.

    The table is created from the earlier years if it does not exist. ``merge_action`` records how the latest year
    affected each row. It is derived at read time, so it is also correct for rows that the merge does not rewrite.
    """
    panel_df = fill_unknown_label(read_panel(spark, data_dir))
    latest_year = F.lit(panel_df.agg(F.max(YEAR)).first()[0])
    year = F.col(YEAR)
    table = ParquetTable(
        spark, f"{output_dir or new_scratch_path(spark)}/features", MergeRule("row_id")
    )
    if not table.exists():
        table.create(_build_incremental_features(panel_df.where(year < latest_year)))
    is_new_year = F.coalesce(
        year > F.lit(table.read().agg(F.max(YEAR)).first()[0]), F.lit(True)
    )
    merge_panel_rows(table, panel_df.where(is_new_year | (year == latest_year)))

    merge_action = (
        F.when(year == latest_year, "inserted")
        .when(F.col("country_last_year") == latest_year, "updated")
        .otherwise("kept")
    )
    feature_cols = (
        "economy_t1_x_health_t1",
        "country_economy_mean",
        "health_x_country_economy_mean",
    )
    return table.read().select(
        "row_id", "country", YEAR, *feature_cols, merge_action.alias("merge_action")
    )
