"""DuckDB reference queries for the feature engineering jobs."""

from panelspark.plans import shared_sql as sql
from panelspark.plans.shared_sql import (
    CANDIDATES_CTE,
    FIELD_LIST,
    PANEL_CTE,
    LAG_TEMPLATE,
    unpivot,
    render_each,
    with_continent,
)
from panelspark.schema import FEATURES, MEASURES

BUILD_TRAINING_FEATURE_SETS = f"""
WITH {sql.REPORTS_CTE}, {sql.resolved_countries_cte("reports")}
SELECT line_id, {FIELD_LIST} FROM {sql.training_features(with_continent("resolved"), "line_id")}"""

EXPORT_FEATURE_SETS = f"WITH {sql.FEATURE_ROWS_CTE} SELECT {FIELD_LIST} FROM features"

PANEL_SERVING_FEATURES = f"""
WITH {PANEL_CTE}
SELECT row_id, country, report_year, {FIELD_LIST}
FROM {sql.serving_features(with_continent("named", for_training=False), "row_id")}"""

LAG_FEATURES = f"""
WITH {PANEL_CTE}
SELECT row_id, country, report_year, {render_each(LAG_TEMPLATE, ["report_year"])} AS previous_year,
    {render_each(f"{LAG_TEMPLATE} AS #_t1", MEASURES)}
FROM named"""

CHANGE_FEATURES = f"""
WITH {PANEL_CTE}
SELECT row_id, country, report_year, {render_each(f"coalesce(# - {LAG_TEMPLATE}, 0) AS #_diff", MEASURES)} FROM named"""

PRODUCT_AND_RATIO_FEATURES = f"""
WITH {PANEL_CTE} SELECT row_id, health * economy AS health_x_economy, {sql.RATIO_EXPRESSIONS} FROM panel"""

CONTINENT_STATS = f"""
WITH {PANEL_CTE}
SELECT continent, count(*) AS n_rows, {sql.continent_statistics()} FROM {with_continent("panel")} GROUP BY continent"""

COUNTRY_STATS = f"""
WITH {PANEL_CTE} SELECT country, count(*) AS n_rows, {sql.country_statistics()} FROM named GROUP BY country"""

ATTACH_GROUP_STATS = f"""
WITH {PANEL_CTE} SELECT row_id, country, continent, {sql.GROUP_STATISTICS} FROM {with_continent("named")}"""

WIDE_FEATURE_TABLE = f"WITH {CANDIDATES_CTE} SELECT * EXCLUDE (happiness_score_t1, happiness_score_diff) FROM candidates"

CORRELATED_FEATURE_PAIRS = f"WITH {CANDIDATES_CTE} SELECT * FROM strong_pairs"

CORRELATED_INTERACTIONS = f"""
WITH {PANEL_CTE}, cells AS ({unpivot("panel", MEASURES, "row_id")}),
pairs AS (
    SELECT row_id, a.column_name || '_x_' || b.column_name AS feature, a.v AS x, b.v AS y
    FROM cells a JOIN cells b USING (row_id) WHERE a.column_name != b.column_name)
SELECT row_id, feature, x * y AS feature_value FROM pairs
WHERE feature IN (SELECT feature FROM pairs GROUP BY feature HAVING abs({sql.pearson("x", "y")}) > 0.6)
    AND NOT contains(feature, 'happiness_score')"""

TRAIN_SERVE_SKEW = f"""
WITH {PANEL_CTE}, trained AS {sql.training_features("named", "row_id")}, served AS {sql.serving_features("named", "row_id")}
""" + render_each(
    """SELECT '#' AS feature, count(gap) AS n_compared, count(*) FILTER (gap > 1e-9) AS n_different,
        avg(gap) AS mean_abs_diff, max(gap) AS max_abs_diff
    FROM (SELECT abs(trained.# - served.#) AS gap FROM trained JOIN served USING (row_id))""",
    FEATURES,
    " UNION ALL ",
)

REFRESH_FEATURES_FOR_NEW_YEAR = f"""
WITH {PANEL_CTE}
SELECT row_id, country, report_year, {render_each(LAG_TEMPLATE, ["economy", "health"], " * ")} AS economy_t1_x_health_t1,
    avg(economy) OVER (PARTITION BY country) AS country_economy_mean,
    health * avg(economy) OVER (PARTITION BY country) AS health_x_country_economy_mean,
    CASE max(report_year) OVER () WHEN report_year THEN 'inserted'
        WHEN max(report_year) OVER (PARTITION BY country) THEN 'updated' ELSE 'kept' END AS merge_action
FROM named"""
