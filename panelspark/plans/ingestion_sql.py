"""DuckDB reference queries for the ingestion jobs."""

from panelspark.plans.shared_sql import PANEL_CTE, REPORTS_CTE, render_each
from panelspark.schema import COMMON_COLUMNS

_COMMON_COLUMN_LIST = render_each("#", COMMON_COLUMNS)

INGEST_YEARLY_FILES = f"WITH {REPORTS_CTE} SELECT line_id, report_year, {_COMMON_COLUMN_LIST} FROM reports"

AUDIT_REPORT_FILES = f"""
WITH {REPORTS_CTE},
files AS (SELECT file_name, report_year, count(*) FILTER (line_no != 1) AS n_lines FROM split_lines GROUP BY ALL),
found AS (SELECT file_name, list(common_name) AS names FROM headers GROUP BY ALL),
loaded AS (SELECT file_name, count(*) AS n FROM reports GROUP BY ALL)
SELECT file_name, report_year, file_name NOT IN (SELECT file_name FROM layouts) AS is_broken,
    concat_ws(',', {render_each("CASE WHEN list_contains(names, '#') IS NOT TRUE THEN '#' END", sorted(COMMON_COLUMNS))})
        AS missing_columns,
    n_lines, coalesce(n, 0) AS n_loaded, n_lines - coalesce(n, 0) AS n_rejected
FROM files LEFT JOIN found USING (file_name) LEFT JOIN loaded USING (file_name)"""

HARMONISE_HEADERS = rf"""
WITH {REPORTS_CTE},
harmonised AS (
    SELECT file_name, column_no::INT AS column_no, raw_header, coalesce(common_name, regexp_replace(
        regexp_replace(lower(raw_header), '[\pZ\t-\r\x{{85}}]+', '_', 'g'), '[^\pL\pN_]', '', 'g')) AS column_name
    FROM headers SEMI JOIN layouts USING (file_name))
SELECT *, count(DISTINCT file_name) OVER (PARTITION BY column_name) = (SELECT count(*) FROM layouts) AS is_shared
FROM harmonised"""

APPEND_REPORTS_TO_PANEL = f"""
WITH {PANEL_CTE}, {REPORTS_CTE}
SELECT 'panel' AS source_name, row_id AS source_id, report_year, {_COMMON_COLUMN_LIST} FROM panel
UNION ALL SELECT 'files', line_id, report_year, {_COMMON_COLUMN_LIST} FROM reports"""
