"""DuckDB SQL for the expected output tables of the decoding and scoring jobs once the topic is fully consumed."""

from panelspark.plans.shared_sql import FIELD_LIST, render_each, leaves
from panelspark.schema import FIELDS, LEGACY_FIELD_NAMES

_NUMERIC_FIELDS = [name for name in FIELDS if name != "continent"]


def _path(name: str) -> str:
    legacy_path = f"""'$."{LEGACY_FIELD_NAMES.get(name, name)}"'"""
    return f"CASE WHEN json_exists(doc, {legacy_path}) THEN {legacy_path} ELSE '$.{name}' END"


def _is_invalid_field(name: str) -> str:
    if name == "continent":
        return "continent_type != 'NULL' AND NOT (continent_type = 'VARCHAR' AND length(continent) <= 50)"
    is_number = f"{name}_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast({name} AS DOUBLE))"
    return f"{name}_type != 'NULL' AND ({is_number}) IS NOT TRUE"


_FIELD_EXTRACTIONS = ", ".join(
    f"json_type(doc, {_path(name)}) AS {name}_type, json_extract_string(doc, {_path(name)}) AS {name}"
    for name in FIELDS
)
_INVALID_FIELD_NAMES = ", ".join(
    f"CASE WHEN {_is_invalid_field(name)} THEN '{name}' END" for name in sorted(FIELDS)
)

MESSAGES_CTE = f"""
documents AS (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM feature_messages),
extracted AS (SELECT *, json_type(doc) IS DISTINCT FROM 'OBJECT' AS is_malformed, {_FIELD_EXTRACTIONS} FROM documents),
faults AS (
    SELECT *, concat_ws(',', {render_each("CASE WHEN #_type IS NULL THEN '#' END", sorted(FIELDS))}) AS missing,
        concat_ws(',', {_INVALID_FIELD_NAMES}) AS bad
    FROM extracted),
judged AS (
    SELECT *, CASE WHEN is_malformed THEN 'malformed' WHEN missing != '' THEN 'missing_field'
                   WHEN bad != '' THEN 'bad_value' END AS reason
    FROM faults),
accepted AS (
    SELECT * REPLACE ({render_each("try_cast(# AS DOUBLE) AS #", _NUMERIC_FIELDS)})
    FROM (SELECT msg_offset, record_key, {FIELD_LIST} FROM judged WHERE reason IS NULL))"""

SCORED_MESSAGES_CTE = f"{MESSAGES_CTE}, {leaves('accepted', 'msg_offset')}"

DECODE_MESSAGE_STREAM = f"WITH {MESSAGES_CTE} SELECT * FROM accepted"

QUARANTINE_BAD_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_offset, record_key, reason,
    CASE reason WHEN 'missing_field' THEN missing WHEN 'bad_value' THEN bad END AS bad_fields, payload
FROM judged WHERE reason IS NOT NULL"""

# The next three queries omit non-deterministic columns: processing timestamps and generated IDs.
PREDICTION_LOG = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT msg_offset, record_key, happiness_score, prediction AS predicted_happiness_score FROM scored"""

LATEST_PREDICTIONS = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT record_key, msg_offset, {FIELD_LIST}, prediction AS predicted_happiness_score
FROM scored QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY record_key)"""

MERGED_PREDICTIONS = f"""
WITH latest AS ({LATEST_PREDICTIONS})
SELECT * EXCLUDE (msg_offset) FROM latest
UNION ALL
SELECT record_key, {FIELD_LIST}, predicted_happiness_score FROM predicted_data ANTI JOIN latest USING (record_key)"""
