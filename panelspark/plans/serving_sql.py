"""DuckDB reference queries for the publishing jobs."""

from panelspark.plans.shared_sql import (
    FIELD_LIST,
    REPORTS_CTE,
    leaves,
    resolved_countries_cte,
    serving_features,
    with_continent,
)

_PUBLISHED_CTE = f"""{REPORTS_CTE}, {resolved_countries_cte("reports")},
published AS (
    SELECT line_id AS record_key, {FIELD_LIST}
    FROM {serving_features(with_continent("resolved", for_training=False), "line_id")})"""

PUBLISH_SERVING_FEATURES = f"WITH {_PUBLISHED_CTE} SELECT * FROM published"

PUBLISH_AND_SCORE_REPORTS = f"""
WITH {_PUBLISHED_CTE}, {leaves("published", "record_key")}
SELECT record_key, continent, happiness_score, prediction AS predicted_happiness_score FROM scored"""
