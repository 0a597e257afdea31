"""DuckDB reference query for the rows delivered to the database, excluding database-generated IDs."""

from panelspark.plans.shared_sql import FIELD_LIST, LATEST_STORED_CTE

DELIVERED_PREDICTIONS = f"""
WITH {LATEST_STORED_CTE}
SELECT record_key, {FIELD_LIST}, predicted_happiness_score, stored_at
FROM held WHERE coalesce(length(continent), 0) <= 50"""
