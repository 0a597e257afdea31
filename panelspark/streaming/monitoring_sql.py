"""DuckDB SQL equivalents of the monitoring jobs' output tables once all input has been processed."""

from panelspark.plans.shared_sql import (
    FEATURE_ROWS_CTE,
    PANEL_CTE,
    QUARTILES,
    unpivot,
    error_metrics,
    is_outlier,
)
from panelspark.schema import FEATURES
from panelspark.streaming.scoring_sql import MESSAGES_CTE, SCORED_MESSAGES_CTE

STREAM_RUNNING_METRICS = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT coalesce(continent, 'Unknown') AS continent, count(*) AS n_messages, {error_metrics("prediction")}
FROM scored WHERE happiness_score IS NOT NULL GROUP BY 1"""

STREAM_HOURLY_MESSAGE_COUNTS = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', m.sent_at) AS hour_start, count(*) AS n_deliveries, count(DISTINCT msg_offset) AS n_messages,
    count(DISTINCT msg_offset) FILTER (reason IS NULL) AS n_valid,
    count(DISTINCT msg_offset) FILTER (reason IS NOT NULL) AS n_rejected
FROM feature_messages m JOIN judged USING (msg_offset) GROUP BY 1"""

STREAM_FEATURE_OUTLIERS = f"""
WITH {MESSAGES_CTE}, {FEATURE_ROWS_CTE},
fences AS (SELECT column_name, {QUARTILES} FROM ({unpivot("features", FEATURES, "row_id")}) GROUP BY column_name)
SELECT msg_offset, column_name AS feature, v AS feature_value, CASE WHEN v < q1 THEN 'low' ELSE 'high' END AS side
FROM ({unpivot("accepted", FEATURES, "msg_offset")}) JOIN fences USING (column_name) WHERE {is_outlier("v")}"""

STREAM_COUNTRY_STATS = f"""
WITH {PANEL_CTE}
SELECT country, count(*) AS n_rows, avg(happiness_score) AS country_happiness_mean,
    avg(economy) AS country_economy_mean,
    max(report_year) AS latest_year, last(happiness_score ORDER BY report_year, row_id) AS latest_score
FROM named GROUP BY country"""
