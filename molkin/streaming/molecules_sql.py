"""DuckDB SQL for the final state of the fingerprint table. The property stream's final state matches the batch upsert."""

from molkin.plans.extraction import STRUCTURES
from molkin.plans.extraction_sql import json_string_field, latest_rows_sql
from molkin.plans.fingerprinting_sql import TOKEN_LIBRARY_CTE

FINGERPRINT_STORE = f"""
WITH incoming AS {latest_rows_sql(STRUCTURES)},
structures AS (
    SELECT molecule_id, {json_string_field("doc", "canonical_smiles")} AS canonical_smiles, load_seq FROM incoming
    UNION ALL SELECT molecule_id, canonical_smiles, NULL FROM compound_structures ANTI JOIN incoming USING (molecule_id)
),
{TOKEN_LIBRARY_CTE}
SELECT molecule_id, fingerprint, n_set, load_seq FROM token_library JOIN structures USING (molecule_id)
"""
