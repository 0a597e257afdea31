"""DuckDB reference queries for the cleaning jobs."""

from panelspark.plans.shared_sql import (
    PANEL_CTE,
    QUARTILES,
    unpivot,
    render_each,
    is_outlier,
    std,
    impute_trust,
    replace_outliers,
)
from panelspark.schema import COMMON_COLUMNS, MEASURES, NUMERIC_COLUMNS

_KEYS = "row_id, report_year"


def _impute_trust_query(partition_clause: str) -> str:
    return f"""
WITH {PANEL_CTE}
SELECT row_id, p.report_year, f.trust, p.trust IS NULL AND f.trust IS NOT NULL AS was_imputed
FROM panel p JOIN {impute_trust("panel", partition_clause)} f USING (row_id)"""


DROP_INCOMPLETE_ROWS = f"WITH {PANEL_CTE} SELECT * FROM panel WHERE {render_each('# IS NOT NULL', COMMON_COLUMNS, ' AND ')}"

IMPUTE_OVERALL_MEDIAN = _impute_trust_query("")

IMPUTE_YEAR_MEDIAN = _impute_trust_query("PARTITION BY report_year")

DETECT_OUTLIERS = f"""
WITH {PANEL_CTE}, cells AS ({unpivot("panel", NUMERIC_COLUMNS, _KEYS)})
SELECT row_id, column_name, report_year, CASE WHEN v < q1 THEN 'low' ELSE 'high' END AS side, v AS outlier_value, q1, q3
FROM cells JOIN (SELECT report_year, column_name, {QUARTILES} FROM cells GROUP BY ALL) USING (report_year, column_name)
WHERE {is_outlier("v")}"""

REPLACE_OUTLIERS = f"WITH {PANEL_CTE} SELECT * EXCLUDE (country) FROM ({replace_outliers('panel', NUMERIC_COLUMNS)})"

CLEAN_PANEL_WITH_REPORT = f"""
WITH {PANEL_CTE}, filled AS {impute_trust("panel")}, cleaned AS ({replace_outliers("filled", MEASURES)})
SELECT r.report_year, column_name, count(f.v) - count(r.v) AS n_imputed, count(*) FILTER (f.v != c.v) AS n_replaced,
    count(*) - count(c.v) AS n_null_after, avg(r.v) AS mean_before, {std("r.v")} AS std_before,
    avg(c.v) AS mean_after, {std("c.v")} AS std_after
FROM ({unpivot("panel", MEASURES, _KEYS)}) r
JOIN ({unpivot("filled", MEASURES, _KEYS)}) f USING (row_id, column_name)
JOIN ({unpivot("cleaned", MEASURES, _KEYS)}) c USING (row_id, column_name)
GROUP BY ALL"""
