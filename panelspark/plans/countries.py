"""Resolve country names against the country register and look up their continents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.text import strip
from panelspark.operators.joins import join_group_stats, lookup
from panelspark.operators.matching import EXACT_SCORE, best_matches
from panelspark.operators.ordering import distinct_values
from panelspark.schema import YEAR
from panelspark.sources.tables import fill_unknown_label, read_panel, read_table
from panelspark.workspace import checkpoint

# The models have no category for this continent, so training data maps it to Unknown.
UNMODELLED_CONTINENT = "Antarctica"

APPROX_MAX_MISS_RATE = 0.05


def read_country_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official country names as (``id``, ``name``)."""
    return read_table(spark, data_dir, "countries").selectExpr(
        "country_id AS id", "country_name AS name"
    )


def read_continents(
    spark: SparkSession, data_dir: str, for_training: bool = False
) -> DataFrame:
    """Read the official ``country`` to ``continent`` mapping, omitting countries without a continent."""
    continent_names_df = read_table(spark, data_dir, "continents")
    if for_training:
        continent_names_df = continent_names_df.where(
            F.col("continent") != UNMODELLED_CONTINENT
        )
    joined_df = join_group_stats(
        read_table(spark, data_dir, "countries"),
        continent_names_df,
        ["continent_code"],
        "inner",
    )
    return joined_df.selectExpr("country_name AS country", "continent")


def add_continent(
    df: DataFrame, continents: DataFrame, for_reuse: bool = False
) -> DataFrame:
    """Add ``continent`` by exact match on ``country``; unmatched rows get Unknown."""
    return fill_unknown_label(
        lookup(df, continents, ["country"], for_reuse=for_reuse), "continent"
    )


def resolve_countries(
    df: DataFrame, register_df: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Set ``country`` to the best-matching official name or Unknown, and add ``raw_country`` and ``match_score``.

    With ``keep_unmatched``, unmatched names are left unchanged so that distinct countries keep separate histories.
    """
    # Official names resolve to themselves, so only the other spellings need to be joined to the rows.
    unofficial_df = (
        _match_distinct_names(df, register_df)
        .where("NOT raw_country <=> country")
        .withColumn("_listed", F.lit(True))
    )
    joined_df = lookup(
        df.withColumnRenamed("country", "raw_country"),
        checkpoint(unofficial_df),
        ["raw_country"],
    )
    is_official = F.isnotnull("raw_country") & F.isnull("_listed")
    resolved_df = joined_df.withColumns(
        {
            "country": F.when(is_official, F.col("raw_country")).otherwise(
                F.col("country")
            ),
            "match_score": F.when(is_official, float(EXACT_SCORE)).otherwise(
                F.col("match_score")
            ),
        }
    ).drop("_listed")
    if keep_unmatched:
        resolved_df = resolved_df.withColumn(
            "country", F.coalesce("country", "raw_country")
        )
    return fill_unknown_label(resolved_df)


def build_country_lookup(
    df: DataFrame, register_df: DataFrame, continents: DataFrame
) -> DataFrame:
    """Build a checkpointed lookup from each distinct ``raw_country`` to its official ``country`` and ``continent``."""
    return checkpoint(
        _match_distinct_names(df, register_df)
        .drop("match_score")
        .join(continents, "country", "left")
    )


def join_country_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Resolve ``country`` and add its continent in a single join with the result of ``build_country_lookup``."""
    joined_df = lookup(
        df.withColumnRenamed("country", "raw_country"),
        lookup_df,
        ["raw_country"],
        for_reuse=True,
    )
    return fill_unknown_label(
        fill_unknown_label(joined_df.drop("raw_country")), "continent"
    )


def _match_distinct_names(
    df: DataFrame, register_df: DataFrame, miss_share: float = 0.0
) -> DataFrame:
    names_df = df.select(F.col("country").alias("raw_name"))
    return best_matches(names_df, register_df, miss_share=miss_share).toDF(
        "raw_country", "country", "match_score"
    )


def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with its best-matching official country name and the match score."""
    panel_df = read_panel(spark, data_dir).select("row_id", "country")
    return resolve_countries(panel_df, read_country_register(spark, data_dir))


def approx_match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct spelling, missing at most 5% of fuzzy matches to skip the most expensive searches."""
    return fill_unknown_label(
        _match_distinct_names(
            read_panel(spark, data_dir),
            read_country_register(spark, data_dir),
            APPROX_MAX_MISS_RATE,
        )
    )


def country_year_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolved countries with multiple rows in a year, where lags and means would mix distinct countries."""
    spelling_counts_df = (
        read_panel(spark, data_dir)
        .groupBy("country", YEAR)
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
    )
    country_counts_df = (
        resolve_countries(spelling_counts_df, read_country_register(spark, data_dir))
        .groupBy("country", YEAR)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("raw_country").alias("n_spellings"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )
    return country_counts_df.where("n_rows > 1")


def lookup_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with the continent of its trimmed country name, or Unknown."""
    raw_df = read_panel(spark, data_dir).selectExpr("row_id", "country AS given")
    trimmed_df = raw_df.withColumn("country", strip(F.col("given")))
    return add_continent(trimmed_df, read_continents(spark, data_dir)).selectExpr(
        "row_id", "given AS country", "continent"
    )


def distinct_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct continents across all years, numbered in sort order, as the categories for encoding."""
    names_df = (
        read_panel(spark, data_dir)
        .select("country")
        .distinct()
        .select(strip(F.col("country")).alias("country"))
    )
    with_continent_df = add_continent(
        names_df, read_continents(spark, data_dir, for_training=True)
    )
    return distinct_values(with_continent_df, "continent").withColumn(
        "sort_no", F.col("sort_no").cast("int")
    )
