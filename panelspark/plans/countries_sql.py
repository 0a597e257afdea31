"""DuckDB reference queries for the name-matching and continent jobs."""

from panelspark.plans.shared_sql import (
    resolved_countries_cte,
    strip_whitespace,
    with_continent,
)

MATCH_COUNTRY_NAMES = f"""
WITH {resolved_countries_cte("country_years")} SELECT row_id, raw_country, country, match_score FROM resolved"""

COUNTRY_YEAR_COLLISIONS = f"""
WITH {resolved_countries_cte("country_years")}
SELECT country, report_year, count(*) AS n_rows, count(DISTINCT raw_country) AS n_spellings, min(row_id) AS first_row_id
FROM resolved GROUP BY ALL HAVING count(*) > 1"""

LOOKUP_CONTINENTS = f"""
SELECT row_id, country, continent FROM {with_continent("country_years", strip_whitespace("t.country"), for_training=False)}"""

DISTINCT_CONTINENTS = f"""
SELECT continent, row_number() OVER (ORDER BY continent)::INT AS sort_no
FROM {with_continent("country_years", strip_whitespace("t.country"))} GROUP BY continent"""
