"""DuckDB reference query for reconciling the result table with its source topic."""

from panelspark.plans.shared_sql import LATEST_STORED_CTE, render_each
from panelspark.schema import FIELDS
from panelspark.streaming.scoring_sql import MESSAGES_CTE

RECONCILE_TOPIC_WITH_TABLE = f"""
WITH {MESSAGES_CTE}, {LATEST_STORED_CTE},
counts AS (SELECT record_key, count(DISTINCT msg_offset) AS n FROM feature_messages GROUP BY record_key),
sent AS (SELECT * FROM accepted QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY record_key)),
compared AS (
    SELECT record_key, n, msg_offset, prediction_id,
        concat_ws(',', {render_each("CASE WHEN sent.# IS DISTINCT FROM held.# THEN '#' END", sorted(FIELDS))}) AS differing
    FROM counts LEFT JOIN sent USING (record_key) FULL JOIN held USING (record_key))
SELECT record_key,
    CASE WHEN n IS NULL THEN 'not_sent' WHEN msg_offset IS NULL THEN 'rejected'
         WHEN prediction_id IS NULL THEN 'missing' WHEN differing != '' THEN 'stale' ELSE 'current' END AS status,
    coalesce(n, 0) AS n_messages, msg_offset AS latest_offset,
    CASE WHEN status = 'stale' THEN differing END AS differing_fields
FROM compared"""
