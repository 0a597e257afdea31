"""DuckDB SQL equivalents of the encoding and splitting jobs."""

from panelspark.plans.shared_sql import (
    FEATURE_ROWS_CTE,
    FIELD_LIST,
    IS_TEST,
    PANEL_CTE,
    LAG_TEMPLATE,
    RATIO_EXPRESSIONS,
    render_each,
    with_continent,
)
from panelspark.schema import FIELDS, SERVED_CONTINENTS

ONE_HOT_FITTED = """
SELECT row_id, 'continent_' || category AS indicator_name,
    (continent IS NOT DISTINCT FROM category)::INT AS indicator_value
FROM feature_rows,
    (SELECT DISTINCT continent AS category FROM feature_rows
     WHERE continent > (SELECT min(continent) FROM feature_rows))"""

_INDICATORS = ", ".join(
    f"(continent IS NOT DISTINCT FROM '{label}')::INT AS continent_{label.lower().replace(' ', '_')}"
    for label in SERVED_CONTINENTS
)

ONE_HOT_FIXED = f"SELECT record_key, {_INDICATORS} FROM predicted_data"

SPLIT_TRAIN_TEST = f"SELECT row_id, {IS_TEST} AS is_test FROM feature_rows"

MIN_MAX_SCALE_TARGET = f"""
WITH {FEATURE_ROWS_CTE},
sides AS (SELECT row_id, {IS_TEST} AS is_test, happiness_score AS y FROM features),
bounds AS (
    SELECT min(y) AS lo, CASE WHEN min(y) = max(y) THEN 1 ELSE max(y) - min(y) END AS span
    FROM sides WHERE NOT is_test)
SELECT row_id, is_test, (y - lo) / span AS scaled_score, (y - lo) / span * span + lo AS restored_score
FROM sides, bounds"""

POINT_IN_TIME_FEATURES = f"""
WITH {PANEL_CTE},
derived AS (
    SELECT *, {RATIO_EXPRESSIONS}, health * economy AS health_x_economy,
        {render_each(f"coalesce({LAG_TEMPLATE}, 0)", ["economy", "health"], " * ")} AS economy_t1_x_health_t1,
        {render_each(f"coalesce({LAG_TEMPLATE}, 0)", ["family", "freedom"], " * ")} AS family_t1_x_freedom_t1,
        avg(economy) OVER (PARTITION BY country ORDER BY report_year) AS country_economy_mean,
        health * country_economy_mean AS health_x_country_economy_mean
    FROM {with_continent("named")})
SELECT row_id, country, report_year, {FIELD_LIST} FROM derived WHERE {render_each("# IS NOT NULL", FIELDS, " AND ")}"""
