"""DuckDB SQL equivalents of the ingestion jobs."""

from molkin.schemas import LOOKUP_FIELDS, MOLECULE_FIELDS

# ``elements`` is null unless the response is valid.
RESPONSES_CTE = """
bodies AS (SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS valid_body FROM api_pages),
arrays AS (SELECT *, json_extract(valid_body, '$."' || endpoint || 's"') AS listed FROM bodies),
responses AS (SELECT *, CASE WHEN json_type(listed) = 'ARRAY' THEN listed::JSON[] END AS elements FROM arrays),
all_records AS (
    SELECT * FROM (
        SELECT fetch_id, endpoint, page_offset,
               generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
        FROM responses)
    WHERE json_type(record) = 'OBJECT'),
records AS (
    SELECT * FROM all_records
    WHERE fetch_id IN (SELECT max(fetch_id) FROM responses WHERE elements IS NOT NULL GROUP BY endpoint, page_offset)),
members AS (
    SELECT *, json_type(record, '$."' || field || '"') AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM records))
"""

MOLECULE_RECORDS = f"""
WITH {RESPONSES_CTE}
SELECT page_offset, record_no, {", ".join(f"record ->> '{name}' AS {name}" for name in MOLECULE_FIELDS)}
FROM records WHERE endpoint = 'molecule'
"""

LOOKUP_RECORDS = f"""
WITH {RESPONSES_CTE}
SELECT page_offset, record_no, {", ".join(f"record ->> '{name}' AS {name}" for name in LOOKUP_FIELDS)}
FROM records WHERE endpoint = 'id_lookup'
"""

COLUMN_COMPLETENESS = f"""
WITH {RESPONSES_CTE},
cells AS (
    SELECT field, kind <> 'NULL' AS is_filled, true AS is_new FROM members WHERE endpoint = 'molecule'
    UNION ALL SELECT unnest({list(MOLECULE_FIELDS)}), false, false
    UNION ALL SELECT unnest({list(MOLECULE_FIELDS)}), unnest([{", ".join(MOLECULE_FIELDS)}]) IS NOT NULL, false
    FROM molecule_raw)
SELECT field AS column_name, bool_and(is_new) AS is_new, count(*) FILTER (is_filled) AS n_filled,
       (SELECT count(*) FROM molecule_raw) + (SELECT count(*) FROM records WHERE endpoint = 'molecule')
           - n_filled AS n_null
FROM cells GROUP BY field
"""

OFFSET_GAPS = f"""
WITH {RESPONSES_CTE},
uncovered AS (
    SELECT endpoint, unnest(range(max(page_offset + page_limit))) AS place FROM responses GROUP BY endpoint
    EXCEPT
    SELECT endpoint, unnest(range(page_offset, page_offset + page_limit)) FROM responses WHERE elements IS NOT NULL),
runs AS (
    SELECT endpoint, min(place) AS first_offset, max(place) AS last_offset
    FROM (SELECT *, place - row_number() OVER (PARTITION BY endpoint ORDER BY place) AS run FROM uncovered)
    GROUP BY endpoint, run)
SELECT runs.*, count(fetch_id) AS n_failed
FROM runs LEFT JOIN responses r
    ON r.endpoint = runs.endpoint AND elements IS NULL AND page_offset BETWEEN first_offset AND last_offset
GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH {RESPONSES_CTE},
totals AS (SELECT endpoint, count(*) AS n, min([page_offset, record_no]) AS start FROM records GROUP BY endpoint)
SELECT endpoint, field, count(*) AS n_present, n - count(*) AS n_absent,
       count(*) FILTER (kind = 'NULL') AS n_null, count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS n_nested,
       bool_or([page_offset, record_no] = start) AS in_first_record
FROM members JOIN totals USING (endpoint) GROUP BY endpoint, field, n
"""
