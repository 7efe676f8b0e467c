"""DuckDB reference queries for the dictionary jobs."""

from molkin.plans.extraction_sql import json_string_field, valid_json

MOLECULE_TYPES_CTE = "types AS (SELECT molecule_id, min(molecule_type) AS molecule_type FROM molecule_dictionary GROUP BY ALL)"

_LATEST_RAW_CTE = """
newest AS (
    SELECT * FROM molecule_raw WHERE molecule_id IS NOT NULL
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY molecule_id))
"""

CLEAN_DICTIONARY = f"""
WITH {_LATEST_RAW_CTE}
SELECT molecule_id, pref_name, molecule_type, max_phase,
       {json_string_field(valid_json("molecule_hierarchy"), "parent_id")} AS parent_id
FROM newest
UNION ALL
SELECT molecule_id, min(pref_name), min(molecule_type), min(max_phase), min(parent_id)
FROM molecule_dictionary ANTI JOIN newest USING (molecule_id) WHERE molecule_id IS NOT NULL GROUP BY molecule_id
"""

SYNONYM_INDEX = f"""
WITH {_LATEST_RAW_CTE},
entries AS (SELECT molecule_id, unnest(json_extract({valid_json("molecule_synonyms")}, '$[*]')) AS entry FROM newest),
names AS (
    SELECT molecule_id, trim({json_string_field("entry", "molecule_synonym")}, ' ') AS synonym,
           min({json_string_field("entry", "syn_type")}) AS syn_type
    FROM entries GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY synonym) AS n_molecules FROM names WHERE synonym <> ''
"""
