"""DuckDB reference queries for the batch scoring and evaluation jobs."""

from panelspark.plans.shared_sql import (
    FEATURE_ROWS_CTE,
    error_metrics,
    nullify_non_finite,
    leaves,
    std,
)
from panelspark.schema import FEATURES, PREDICTION, TARGET

_RESIDUALS_CTE = f"""
stored AS (SELECT * REPLACE ({nullify_non_finite([*FEATURES, TARGET, PREDICTION])}) FROM predicted_data),
residuals AS (SELECT *, {TARGET} - {PREDICTION} AS residual FROM stored),
usable AS (SELECT * FROM residuals WHERE residual IS NOT NULL)"""

_METRICS = f"count(*) AS n_rows, {error_metrics(PREDICTION)}, min({TARGET}) AS min_actual, max({TARGET}) AS max_actual"

BATCH_SCORE_FEATURES = f"""
WITH {FEATURE_ROWS_CTE}, {leaves("features", "row_id")} SELECT row_id, {TARGET}, prediction AS {PREDICTION} FROM scored"""

SERVED_MODEL_IMPORTANCES = f"""
WITH {FEATURE_ROWS_CTE}, {leaves("features", "row_id")},
counts AS (SELECT tree_id, leaf, leaf_value AS v, count(*) AS c FROM leaves GROUP BY ALL),
splits AS (
    SELECT tree_id, unnest(split_features) AS feature, 1 << (generate_subscripts(split_features, 1) - 1) AS flag
    FROM served_trees),
effects AS (
    SELECT feature, sum(a.c * b.c / (a.c + b.c) * (a.v - b.v) ** 2) AS effect
    FROM splits JOIN counts a USING (tree_id) JOIN counts b USING (tree_id)
    WHERE a.leaf < b.leaf AND xor(a.leaf, b.leaf) = flag GROUP BY feature)
SELECT feature, n_splits, 100 * coalesce(effect, 0) / nullif(sum(effect) OVER (), 0) AS importance
FROM (SELECT feature, count(*) AS n_splits FROM splits GROUP BY feature) LEFT JOIN effects USING (feature)"""

RESCORE_STORED_PREDICTIONS = f"""
WITH stored AS (SELECT * REPLACE ({nullify_non_finite(FEATURES)}) FROM predicted_data), {leaves("stored", "record_key")}
SELECT record_key, prediction_id, stored_at, {PREDICTION} AS previous_prediction, prediction AS {PREDICTION}
FROM scored"""

PREDICTION_METRICS = f"""
WITH {_RESIDUALS_CTE}
SELECT false AS is_total, coalesce(continent, 'Unknown') AS continent, {_METRICS} FROM usable GROUP BY 2
UNION ALL SELECT true, 'All', {_METRICS} FROM usable"""

PREDICTION_RESIDUALS = f"WITH {_RESIDUALS_CTE} SELECT record_key, {TARGET}, {PREDICTION}, residual FROM residuals"

PREDICTION_CURVE = f"""
WITH {_RESIDUALS_CTE}
SELECT record_key, row_number() OVER (ORDER BY {TARGET}, record_key) - 1 AS curve_index, {TARGET}, {PREDICTION}
FROM usable"""

RESIDUAL_BIAS_BY_BAND = f"""
WITH {_RESIDUALS_CTE}
SELECT floor({TARGET})::BIGINT AS score_band, count(*) AS n_rows, count(*) FILTER (residual > 0) AS n_underestimated,
    avg(residual) AS mean_residual, {std("residual")} AS std_residual, sqrt(avg(residual ** 2)) AS rmse
FROM usable GROUP BY 1"""
