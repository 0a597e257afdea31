"""DuckDB reference queries for the profiling jobs."""

from panelspark.plans.shared_sql import (
    PANEL_CTE,
    QUARTILES,
    REPORTS_CTE,
    unpivot,
    is_outlier,
    pearson,
    std,
    impute_trust,
    replace_outliers,
)
from panelspark.schema import COLUMN_TYPES, NUMERIC_COLUMNS

_CELLS_CTE = f"{PANEL_CTE}, cells AS ({unpivot('panel', NUMERIC_COLUMNS, 'row_id, report_year')})"
_SUMMARY_AGGREGATES = f"avg(v) AS mean, {std('v')} AS std, min(v) AS min_value, {QUARTILES}, max(v) AS max_value"

PANEL_HEAD = f"""
WITH {PANEL_CTE}
SELECT row_number() OVER (ORDER BY country, report_year, row_id)::INT AS sort_no, * FROM named QUALIFY sort_no <= 5"""

PROFILE_COLUMNS = f"WITH {PANEL_CTE} " + " UNION ALL ".join(
    f"""SELECT report_year, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count({name}) AS n_filled FROM panel GROUP BY report_year"""
    for name, data_type in COLUMN_TYPES.items()
)

NULL_COUNTS = f"""
SELECT report_year, column_name, n_rows - n_filled AS n_null FROM ({PROFILE_COLUMNS}) WHERE n_filled < n_rows"""

DESCRIBE_BY_YEAR = f"""
WITH {_CELLS_CTE} SELECT report_year, column_name, count(v) AS n_values, {_SUMMARY_AGGREGATES} FROM cells GROUP BY ALL"""

HISTOGRAMS_BY_YEAR = f"""
WITH {_CELLS_CTE},
ranges AS (
    SELECT report_year, column_name,
        min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
    FROM cells WHERE v IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT report_year, column_name, least(19, floor(20 * (v - lo) / (hi - lo) + 1e-9))::INT AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (report_year, column_name) WHERE v IS NOT NULL GROUP BY ALL)
SELECT report_year, column_name, bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (report_year, column_name, bin_no)"""

_PAIR_CORRELATIONS = f"""a.column_name AS column_a, b.column_name AS column_b, count(a.v * b.v) AS n_pairs,
    {pearson("a.v", "b.v")} AS pearson_r
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL"""

CORRELATIONS_BY_YEAR = f"WITH {_CELLS_CTE} SELECT a.report_year, {_PAIR_CORRELATIONS}"

CORRELATIONS_OVERALL = f"WITH {_CELLS_CTE} SELECT {_PAIR_CORRELATIONS}"

SCORE_SHAPE_BY_YEAR = f"""
WITH {PANEL_CTE},
moments AS (
    SELECT report_year, count(d) AS n_values,
        CASE WHEN min(d) < max(d) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
        CASE WHEN min(d) < max(d) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess
    FROM (SELECT report_year, happiness_score - avg(happiness_score) OVER (PARTITION BY report_year) AS d FROM panel)
    GROUP BY ALL)
SELECT report_year, n_values, round_even(skew, 4) AS skewness, round_even(excess, 4) AS kurtosis,
    CASE WHEN abs(skew) <= 1e-12 THEN 'Approximately symmetric' WHEN skew > 0 THEN 'Slight right skew'
         WHEN skew < 0 THEN 'Slight left skew' END AS skew_label,
    CASE WHEN excess > 3 THEN 'High kurtosis (extreme values)'
         WHEN excess <= 3 THEN 'Low kurtosis (uniform distribution)' END AS kurtosis_label
FROM moments"""

EXPLORE_YEARLY_REPORTS = f"""
WITH {REPORTS_CTE},
raw_cells AS ({unpivot("reports", NUMERIC_COLUMNS, "report_year")}),
cleaned AS ({replace_outliers(impute_trust("reports"), NUMERIC_COLUMNS)}),
raw AS (
    SELECT report_year, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null, {_SUMMARY_AGGREGATES}
    FROM raw_cells GROUP BY ALL),
outliers AS (
    SELECT report_year, column_name, count(*) FILTER ({is_outlier("v")}) AS n_outliers
    FROM raw_cells JOIN raw USING (report_year, column_name) GROUP BY ALL),
clean AS (
    SELECT report_year, column_name, avg(v) AS clean_mean, {pearson("v", "happiness_score")} AS clean_score_corr
    FROM ({unpivot("cleaned", NUMERIC_COLUMNS, "report_year, happiness_score")}) GROUP BY ALL)
SELECT * FROM raw JOIN outliers USING (report_year, column_name) JOIN clean USING (report_year, column_name)"""
