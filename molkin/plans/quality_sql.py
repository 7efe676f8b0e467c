"""DuckDB reference queries for the data quality checks."""

from molkin.plans.fingerprinting_sql import IS_VALID_FINGERPRINT
from molkin.plans.quality import FOREIGN_KEYS, STAGING_IDS

ROW_COUNTS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {column}) AS n_ids,
       count(*) - count({column}) AS n_null_ids
FROM {table}
""" for table, column in STAGING_IDS.items())

LISTED_MOLECULES = """
SELECT molecule_id,
       (SELECT count(DISTINCT target_id) FROM molecule_similarities
        WHERE source_id = molecule_id AND target_id <> source_id) AS n_targets,
       (SELECT count(DISTINCT source_id) FROM molecule_similarities
        WHERE target_id = molecule_id AND target_id <> source_id) AS n_sources,
       CASE WHEN molecule_id IN (SELECT entity_id FROM id_lookup WHERE status <> 'ACTIVE') THEN 'retired'
            WHEN molecule_id IN (SELECT entity_id FROM id_lookup) THEN 'active'
            ELSE 'unknown' END AS registry_state
FROM (SELECT DISTINCT unnest([source_id, target_id]) AS molecule_id FROM molecule_similarities)
WHERE molecule_id IS NOT NULL
"""

_RULES = (
    ("molecule_dictionary", "molecule_id", "not_null", "id IS NULL"),
    ("molecule_dictionary", "molecule_id", "unique", "id IS NOT NULL AND count(*) > 1"),
    (
        "molecule_dictionary",
        "molecule_id",
        "one_type",
        "id IS NOT NULL AND count(DISTINCT [molecule_type]) > 1",
    ),
    ("id_lookup", "entity_id", "not_null", "id IS NULL"),
    ("id_lookup", "entity_id", "unique", "id IS NOT NULL AND count(*) > 1"),
    *(
        (
            *key,
            "foreign_key",
            "id IS NOT NULL AND (id IN (SELECT molecule_id FROM molecule_dictionary)) IS NOT TRUE",
        )
        for key in FOREIGN_KEYS
    ),
)

VIOLATIONS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, id, count(*) AS n_rows
FROM (SELECT *, {column} AS id FROM {table}) GROUP BY id HAVING {violation_condition}
""" for table, column, rule, violation_condition in _RULES)

_MATCH_STATUS_TEMPLATE = """
    CASE WHEN {id} IS NULL THEN 'no_id'
         WHEN NOT EXISTS (FROM compound_properties WHERE molecule_id = {id}) THEN 'no_properties'
         WHEN NOT EXISTS (FROM molecule_dictionary WHERE molecule_id = {id}) THEN 'no_dictionary'
         ELSE 'ok' END"""

UNMATCHED_PAIRS = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT source_id, target_id, {_MATCH_STATUS_TEMPLATE.format(id="source_id")} AS source_state,
           {_MATCH_STATUS_TEMPLATE.format(id="target_id")} AS target_state
    FROM molecule_similarities)
WHERE source_state <> 'ok' OR target_state <> 'ok' GROUP BY ALL
"""

CHUNK_AUDIT = f"""
WITH entries AS (
    SELECT *, {IS_VALID_FINGERPRINT} AS is_valid,
           max(chunk_no) FILTER ({IS_VALID_FINGERPRINT}) OVER (PARTITION BY molecule_id) AS last_valid_chunk,
           molecule_id IN (SELECT molecule_id FROM compound_structures) AS has_structure
    FROM fingerprints)
SELECT chunk_no, count(*) AS n_rows, count(DISTINCT molecule_id) AS n_molecules,
       count(DISTINCT molecule_id) FILTER (NOT is_valid) AS n_malformed,
       count(DISTINCT molecule_id) FILTER (fingerprint = repeat('0', 2048)) AS n_empty,
       count(DISTINCT molecule_id) FILTER (last_valid_chunk > chunk_no) AS n_superseded,
       count(DISTINCT molecule_id) FILTER (NOT has_structure) AS n_orphans
FROM entries GROUP BY chunk_no
"""

COVERAGE_GAPS = f"""
WITH passed AS (
    SELECT entity_id AS molecule_id, 1 AS test FROM id_lookup WHERE entity_type = 'COMPOUND'
    UNION SELECT molecule_id, 2 FROM molecule_dictionary
    UNION SELECT molecule_id, 3 FROM compound_structures WHERE canonical_smiles <> ''
    UNION SELECT molecule_id, 4 FROM compound_properties
    UNION SELECT molecule_id, 5 FROM fingerprints WHERE {IS_VALID_FINGERPRINT})
SELECT molecule_id, bool_or(test = 1) AS in_registry, bool_or(test = 2) AS in_dictionary,
       bool_or(test = 3) AS has_smiles, bool_or(test = 4) AS has_properties, bool_or(test = 5) AS has_fingerprint
FROM passed WHERE molecule_id IS NOT NULL GROUP BY molecule_id HAVING count(*) < 5
"""

SHARED_SKELETONS = """
SELECT molecule_id, standard_inchi_key[:14] AS skeleton,
       min(molecule_id) OVER (PARTITION BY skeleton) AS representative_id,
       count(*) OVER (PARTITION BY skeleton) AS n_same_skeleton,
       count(*) OVER (PARTITION BY standard_inchi_key) AS n_same_key
FROM compound_structures WHERE regexp_full_match(standard_inchi_key, '[A-Z]{14}-[A-Z]{10}-[A-Z]')
QUALIFY n_same_skeleton > 1
"""
