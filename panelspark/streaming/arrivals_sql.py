"""DuckDB SQL equivalent of the yearly summary of all ingested report files."""

from panelspark.plans.shared_sql import REPORTS_CTE

STREAM_ARRIVING_REPORT_FILES = f"""
WITH {REPORTS_CTE}
SELECT report_year, count(DISTINCT file_name) AS n_files, count(*) AS n_rows, count(*) - count(trust) AS n_null_trust,
    avg(happiness_score) AS mean_score, avg(trust) AS mean_trust, avg(generosity) AS mean_generosity
FROM reports GROUP BY report_year"""
