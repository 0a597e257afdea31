"""Building blocks of the DuckDB statements that the tests compare the jobs with.

They state each result in the plainest way, with no thought for scale. Constants in capitals that hold
``name AS (...)`` are common table expressions.
"""

from collections.abc import Iterable

from panelspark.schema import (
    COMMON_COLUMNS,
    FEATURES,
    FIELDS,
    HEADER_ALIASES,
    MEASURES,
    NUMERIC_COLUMNS,
    SERVED_CONTINENTS,
)


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, with the name in place of ``#``."""
    return separator.join(template.replace("#", name) for name in names)


def nullify_non_finite(names: Iterable[str]) -> str:
    return render_each("CASE WHEN isfinite(#) THEN # END AS #", names)


def strip_whitespace(text: str) -> str:
    space = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def std(value: str, over: str = "") -> str:
    return f"stddev_samp({value}) {over} * (min({value}) {over} < max({value}) {over})::INT"


def pearson(a: str, b: str) -> str:
    both = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {both} < max({a}) {both} AND min({b}) {both} < max({b}) {both} THEN corr({a}, {b}) END"


def unpivot(table: str, columns: Iterable[str], keep: str) -> str:
    """A table's numeric cells as rows of ``column_name`` and ``v``."""
    return render_each(
        f"SELECT {keep}, '#' AS column_name, #::DOUBLE AS v FROM {table}",
        columns,
        " UNION ALL ",
    )


def is_outlier(value: str, q1: str = "q1", q3: str = "q3") -> str:
    return f"({value} < {q1} - 1.5 * ({q3} - {q1}) - 1e-9 OR {value} > {q3} + 1.5 * ({q3} - {q1}) + 1e-9)"


def replace_outliers(table: str, columns: Iterable[str]) -> str:
    q1, median, q3 = (
        f"quantile_cont(#::DOUBLE, {p}) OVER (PARTITION BY report_year)"
        for p in (0.25, 0.5, 0.75)
    )
    replaced = render_each(
        f"CASE WHEN {is_outlier('#', q1, q3)} THEN {median} ELSE # END AS #", columns
    )
    return f"SELECT * REPLACE ({replaced}) FROM {table}"


def impute_trust(table: str, partition: str = "PARTITION BY report_year") -> str:
    return f"(SELECT * REPLACE (coalesce(trust, median(trust) OVER ({partition})) AS trust) FROM {table})"


def with_continent(
    table: str, name: str = "t.country", for_training: bool = True
) -> str:
    label = "nullif(continent, 'Antarctica')" if for_training else "continent"
    return f"""(
        SELECT t.*, coalesce({label}, 'Unknown') AS continent
        FROM {table} t LEFT JOIN countries ON {name} = country_name LEFT JOIN continents USING (continent_code))"""


FIELD_LIST = ", ".join(FIELDS)
QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
IS_TEST = "('0x' || md5('42:' || row_id)[:8])::BIGINT < 0.2 * 4294967296"

PANEL_CTE = f"""
panel AS (SELECT row_id, country, report_year, happiness_rank, {nullify_non_finite(MEASURES)} FROM country_years),
named AS (SELECT * REPLACE (coalesce(country, 'Unknown') AS country) FROM panel)"""

FEATURE_ROWS_CTE = f"features AS (SELECT * REPLACE ({nullify_non_finite([*FEATURES, 'happiness_score'])}) FROM feature_rows)"

LATEST_STORED_CTE = f"""
held AS (
    SELECT * REPLACE ({nullify_non_finite([*FEATURES, "happiness_score", "predicted_happiness_score"])}) FROM predicted_data
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY record_key))"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HEADER_ALIAS_VALUES = ", ".join(
    f"('{header}', '{name}')"
    for name, headers in HEADER_ALIASES.items()
    for header in headers
)
_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

REPORTS_CTE = rf"""
spellings(raw_header, common_name) AS (VALUES {_HEADER_ALIAS_VALUES}),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(?:,{_CSV_FIELD_PATTERN})+') THEN [
        CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(text, ',{_CSV_FIELD_PATTERN}', 1)] END AS cells
    FROM (SELECT *, ',' || regexp_replace(line_text, '\r$', '') AS text,
                 try_cast(regexp_extract(file_name, '^[0-9]{{4}}') AS INT) AS report_year FROM report_lines)),
headers AS (
    SELECT * FROM (
        SELECT file_name, report_year, unnest(cells) AS raw_header, generate_subscripts(cells, 1) AS column_no
        FROM split_lines WHERE line_no = 1)
    LEFT JOIN spellings USING (raw_header)),
layouts AS (
    SELECT file_name, count(*) AS n_cells, {render_each("max(column_no) FILTER (common_name = '#') AS #_at", COMMON_COLUMNS)}
    FROM headers WHERE report_year IS NOT NULL
    GROUP BY file_name HAVING count(common_name) = 9 AND count(DISTINCT common_name) = 9),
texts AS (
    SELECT line_id, file_name, report_year, {render_each("nullif(nullif(cells[#_at], ''), 'N/A') AS #", COMMON_COLUMNS)}
    FROM split_lines JOIN layouts USING (file_name) WHERE line_no != 1 AND len(cells) = n_cells),
reports AS (
    SELECT * REPLACE ({nullify_non_finite(MEASURES)}) FROM (
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(happiness_rank, '\s*[+-]?\d+\s*') THEN try_cast(happiness_rank AS INT) END
                AS happiness_rank,
            {render_each(f"CASE WHEN regexp_full_match(#, '{_NUMBER_PATTERN}') THEN try_cast(# AS DOUBLE) END AS #", MEASURES)})
        FROM texts))"""


def _similarity(a: str, b: str, weight: int) -> str:
    """DuckDB counts edits in bytes, so a pair's non-ASCII letters are first swapped for control characters."""
    letters = rf"array_to_string(list_sort(list_distinct(regexp_extract_all({a} || {b}, '[^\x00-\x7f]'))), '')"
    controls = "array_to_string([chr(i::INT) FOR i IN range(1, 32) IF i NOT BETWEEN 9 AND 13], '')"
    swapped = f"levenshtein(translate({a}, {letters}, {controls}), translate({b}, {letters}, {controls}))"
    edits = f"CASE WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b}) ELSE {swapped} END"
    longer = f"greatest(length({a}), length({b}))"
    return f"{weight} * ({longer} - {edits}) / {longer}"


def resolved_countries_cte(table: str) -> str:
    """``resolved``: the table with every name scored against the whole register."""
    words = "array_to_string(list_sort([w FOR w IN string_split(#, ' ') IF w != '']), ' ') AS #_words"
    return f"""
scores AS (
    SELECT spelling, country_id, country_name, greatest(
        {_similarity("spelling", "country_name", 100)},
        {_similarity("spelling_words", "country_name_words", 95)},
        CASE WHEN contains(spelling, country_name) OR contains(country_name, spelling) THEN 90 END) AS match_score
    FROM (SELECT *, {render_each(words, ["spelling"])}
          FROM (SELECT DISTINCT {strip_whitespace("country")} AS spelling FROM {table}) WHERE spelling != ''),
         (SELECT *, {render_each(words, ["country_name"])} FROM countries)),
winners AS (
    SELECT * FROM scores WHERE match_score > 80
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY match_score DESC, country_id) = 1),
resolved AS (
    SELECT t.* REPLACE (coalesce(country_name, 'Unknown') AS country), t.country AS raw_country, match_score
    FROM {table} t LEFT JOIN winners ON {strip_whitespace("t.country")} = spelling)"""


def _derived_features(table: str, key: str, epsilon: str, default_lag: str) -> str:
    lag = f"lag(#, 1, {default_lag}) OVER (PARTITION BY country ORDER BY report_year, {key})"
    return f"""
    SELECT *, health * economy AS health_x_economy,
        {render_each(lag, ["economy", "health"], " * ")} AS economy_t1_x_health_t1,
        {render_each(lag, ["family", "freedom"], " * ")} AS family_t1_x_freedom_t1,
        family / nullif(generosity + {epsilon}, 0) AS family_generosity_ratio,
        economy / nullif(health + {epsilon}, 0) AS economy_health_ratio,
        avg(economy) OVER (PARTITION BY country) AS country_economy_mean,
        health * avg(economy) OVER (PARTITION BY country) AS health_x_country_economy_mean
    FROM {table}"""


def serving_features(table: str, key: str) -> str:
    complete = render_each("# IS NOT NULL", [*NUMERIC_COLUMNS, *FEATURES], " AND ")
    return f"(SELECT * FROM ({_derived_features(impute_trust(table, ''), key, '1e-6', 'NULL')}) WHERE {complete})"


def training_features(table: str, key: str) -> str:
    cleaned = replace_outliers(impute_trust(table), MEASURES)
    filled = f"(SELECT * REPLACE ({render_each('coalesce(#, 0) AS #', MEASURES)}) FROM ({cleaned}))"
    return f"({_derived_features(filled, key, '1e-5', '0')})"


LAG_TEMPLATE = "lag(#) OVER (PARTITION BY country ORDER BY report_year, row_id)"

RATIO_EXPRESSIONS = """economy / nullif(health + 1e-5, 0) AS economy_health_ratio,
    freedom / nullif(trust + 1e-5, 0) AS freedom_trust_ratio,
    family / nullif(generosity + 1e-5, 0) AS family_generosity_ratio"""


def continent_statistics(over: str = "") -> str:
    return f"""avg(economy) {over} AS continent_economy_mean, {std("economy", over)} AS continent_economy_std,
    median(health) {over} AS continent_health_median, avg(happiness_score) {over} AS continent_happiness_mean"""


def country_statistics(over: str = "") -> str:
    return f"""avg(happiness_score) {over} AS country_happiness_mean,
    {std("happiness_score", over)} AS country_happiness_std, {std("trust", over)} AS country_trust_std,
    avg(economy) {over} AS country_economy_mean"""


GROUP_STATISTICS = f"{continent_statistics('OVER (PARTITION BY continent)')}, {country_statistics('OVER (PARTITION BY country)')}"

CANDIDATES_CTE = f"""{PANEL_CTE},
candidates AS (
    SELECT *, {RATIO_EXPRESSIONS}, {GROUP_STATISTICS}
    FROM (SELECT row_id, country, report_year, continent, {render_each("coalesce(#, 0) AS #", MEASURES)},
              {render_each(f"coalesce({LAG_TEMPLATE}, 0) AS #_t1", MEASURES)},
              {render_each(f"coalesce(# - {LAG_TEMPLATE}, 0) AS #_diff", MEASURES)}
          FROM {with_continent("named")})),
candidate_cells AS (
    UNPIVOT candidates ON COLUMNS(* EXCLUDE (row_id, country, report_year, continent)) INTO NAME feature VALUE v),
strong_pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b, {pearson("a.v", "b.v")} AS pearson_r
    FROM candidate_cells a JOIN candidate_cells b ON a.row_id = b.row_id AND a.feature != b.feature
    GROUP BY 1, 2 HAVING abs(pearson_r) > 0.6)"""


def leaves(table: str, key: str) -> str:
    """``leaves`` that each row reaches in the served trees, and the rows as ``scored`` by them."""
    inputs = render_each("WHEN '#' THEN #", FEATURES, " ")
    indicators = render_each(
        "WHEN 'continent_#' THEN (continent IS NOT DISTINCT FROM '#')::INT",
        SERVED_CONTINENTS,
        " ",
    )
    bit = f"(coalesce(CASE split_features[#] {inputs} {indicators} END > split_borders[#], false)::INT << (# - 1))"
    return f"""
leaves AS (
    SELECT {key}, tree_id, {render_each(bit, "123456", " + ")} AS leaf, leaf_values[leaf + 1] AS leaf_value
    FROM {table}, served_trees),
scored AS (
    SELECT * FROM {table} JOIN (SELECT {key}, sum(leaf_value) AS prediction FROM leaves GROUP BY 1) USING ({key}))"""


def error_metrics(predicted: str) -> str:
    square = f"pow(happiness_score - {predicted}, 2)"
    return f"""sqrt(avg({square})) AS rmse,
    CASE WHEN min(happiness_score) < max(happiness_score) THEN 1 - avg({square}) / var_pop(happiness_score) END AS r2"""
