"""DuckDB SQL equivalents of the extraction jobs."""

from molkin.plans.extraction import PROPERTIES, STRUCTURES, TARGETS, TargetTable
from molkin.schemas import NUMERIC_PROPERTIES, PROPERTY_COLUMNS

_NUMBER_PATTERNS = {
    "double": r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *",
    "int": r" *[+-]?\d+ *",
}


def valid_json(column: str) -> str:
    return f"(CASE WHEN json_valid({column}) THEN {column} END)"


def json_string_field(document: str, key: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document} ->> '$.{key}' END"


def valid_rows_sql(target: TargetTable) -> str:
    """Build a subquery that selects the valid raw rows, with their JSON as ``doc``."""
    return f"""(
        SELECT * FROM (SELECT load_seq, molecule_id, {valid_json(target.json_column)} AS doc FROM molecule_raw)
        WHERE molecule_id IS NOT NULL AND len(json_keys(doc)) > 0)"""


def latest_rows_sql(target: TargetTable) -> str:
    return f"(SELECT * FROM {valid_rows_sql(target)} QUALIFY load_seq = max(load_seq) OVER (PARTITION BY molecule_id))"


def _cast_field_sql(name: str, dtype: str) -> str:
    text = f"(doc ->> '$.{name}')"
    if dtype == "string":
        return text
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERNS[dtype]}') AND isfinite(try_cast({text} AS double))"
    return f"CASE WHEN {is_number} THEN try_cast({text} AS {dtype}) END"


def _incoming_cte(target: TargetTable) -> str:
    columns = ", ".join(
        f"{_cast_field_sql(name, dtype)} AS {name}"
        for name, dtype in target.columns.items()
    )
    return f"incoming AS (SELECT molecule_id, {columns} FROM {latest_rows_sql(target)})"


def _upsert_sql(target: TargetTable) -> str:
    return f"""
WITH {_incoming_cte(target)}
SELECT * FROM incoming
UNION ALL BY NAME SELECT * FROM {target.table} ANTI JOIN incoming USING (molecule_id)
"""


UPSERTED_STRUCTURES = _upsert_sql(STRUCTURES)

UPSERTED_PROPERTIES = _upsert_sql(PROPERTIES)

UPSERT_ACTIONS = "UNION ALL".join(f"""
SELECT '{target.table}' AS target_table, molecule_id,
       CASE WHEN n IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action,
       coalesce(n, 0) AS n_versions, load_seq
FROM (SELECT molecule_id, count(*) AS n, max(load_seq) AS load_seq FROM {valid_rows_sql(target)} GROUP BY molecule_id)
FULL JOIN (SELECT molecule_id, true AS was_stored FROM {target.table}) USING (molecule_id)
""" for target in TARGETS)

RAW_PARSE_ERRORS = f"""
WITH texts AS (
    SELECT load_seq, molecule_id, unnest(['molecule_structures', 'molecule_properties']) AS field,
           unnest([molecule_structures, molecule_properties]) AS text
    FROM molecule_raw),
numbers AS (
    SELECT load_seq, molecule_id, doc, unnest({list(NUMERIC_PROPERTIES)}) AS field,
           unnest([{", ".join(_cast_field_sql(name, PROPERTY_COLUMNS[name]) for name in NUMERIC_PROPERTIES)}]) AS number
    FROM (SELECT *, {valid_json("molecule_properties")} AS doc FROM molecule_raw))
SELECT load_seq, molecule_id, 'molecule_id' AS field, 'no_id' AS reason FROM molecule_raw WHERE molecule_id IS NULL
UNION ALL
SELECT load_seq, molecule_id, field, CASE WHEN json_valid(text) THEN 'not_object' ELSE 'broken_json' END
FROM texts WHERE text <> '' AND coalesce(json_type({valid_json("text")}), '') NOT IN ('NULL', 'OBJECT')
UNION ALL
SELECT load_seq, molecule_id, field, 'bad_number'
FROM numbers WHERE number IS NULL AND json_type(doc, '$.' || field) <> 'NULL'
"""

PENDING_PROPERTY_CHANGES = f"""
WITH {_incoming_cte(PROPERTIES)}
SELECT * FROM (
    SELECT molecule_id, unnest({list(NUMERIC_PROPERTIES)}) AS property,
           unnest([{", ".join(f"stored.{name}" for name in NUMERIC_PROPERTIES)}]) AS old_value,
           unnest([{", ".join(f"incoming.{name}" for name in NUMERIC_PROPERTIES)}]) AS new_value
    FROM incoming JOIN compound_properties stored USING (molecule_id))
WHERE old_value IS DISTINCT FROM new_value
"""
