"""DuckDB reference query for ranking features by correlation with the target."""

from panelspark.plans.shared_sql import CANDIDATES_CTE, pearson

TOP_TARGET_CORRELATIONS = f"""
WITH {CANDIDATES_CTE},
all_cells AS (
    SELECT row_id, feature, v FROM candidate_cells
    UNION ALL
    SELECT a.row_id, column_a || '_x_' || column_b, a.v * b.v
    FROM strong_pairs JOIN candidate_cells a ON a.feature = column_a
    JOIN candidate_cells b ON b.feature = column_b AND a.row_id = b.row_id),
correlations AS (
    SELECT feature, abs({pearson("v", "happiness_score")}) AS abs_corr
    FROM all_cells JOIN candidates USING (row_id)
    WHERE feature = 'happiness_score' OR NOT contains(feature, 'happiness_score') GROUP BY feature)
SELECT feature,
    row_number() OVER (ORDER BY feature != 'happiness_score', round(abs_corr, 9) DESC, feature)::INT AS place,
    abs_corr
FROM correlations WHERE abs_corr IS NOT NULL QUALIFY place <= 25"""
