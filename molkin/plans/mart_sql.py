"""DuckDB reference queries for the mart jobs. Surrogate keys are omitted because they are non-deterministic."""

from molkin.plans.dictionary_sql import MOLECULE_TYPES_CTE
from molkin.plans.probe_search_sql import top_ten_sql
from molkin.plans.score_history_sql import CURRENT_SCORES_CTE
from molkin.schemas import TIE_FLAG

DIMENSION_CANDIDATES_CTE = f"{MOLECULE_TYPES_CTE}, described AS (FROM compound_properties JOIN types USING (molecule_id))"

PAIR_IN_DIMENSION = """
    source_id IN (SELECT molecule_id FROM described) AND target_id IN (SELECT molecule_id FROM described)"""

LISTS_WITH_PROPERTIES = """
    molecule_similarities
    JOIN compound_properties s ON s.molecule_id = source_id JOIN compound_properties t ON t.molecule_id = target_id"""


def rounded_mean(expr: str) -> str:
    mean = f"avg({expr}) FILTER (isfinite({expr}))"
    return f"sign({mean}) * floor((abs({mean}) + 1e-10) * 10000 + 0.5) / 10000"


DIMENSION_WITHOUT_KEYS = f"""
WITH {DIMENSION_CANDIDATES_CTE}
SELECT molecule_id, molecule_type, mw_freebase, alogp, psa, cx_logp, molecular_species, full_mwt,
       aromatic_rings::DOUBLE AS aromatic_rings, heavy_atoms::DOUBLE AS heavy_atoms
FROM described WHERE molecule_id IN (SELECT unnest([source_id, target_id]) FROM molecule_similarities)
"""

FACTS_WITHOUT_KEYS = f"""
WITH {DIMENSION_CANDIDATES_CTE}
SELECT source_id, target_id, tanimoto_similarity, {TIE_FLAG} FROM molecule_similarities WHERE {PAIR_IN_DIMENSION}
"""

REFRESHED_FACTS_WITHOUT_KEYS = f"""
WITH {DIMENSION_CANDIDATES_CTE}, {CURRENT_SCORES_CTE}, new_lists AS ({top_ten_sql("current_scores")})
SELECT * FROM (
    SELECT source_id, target_id, tanimoto_similarity, {TIE_FLAG}, false AS is_new
    FROM molecule_similarities ANTI JOIN new_lists USING (source_id)
    UNION ALL SELECT source_id, target_id, score, {TIE_FLAG}, true FROM new_lists)
WHERE {PAIR_IN_DIMENSION}
"""

MEAN_SIMILARITIES = f"""
SELECT source_id AS origin_molecule_id, {rounded_mean("tanimoto_similarity")} AS mean_similarity
FROM molecule_similarities GROUP BY source_id
"""

LIPOPHILICITY_DIFFERENCES = f"""
SELECT source_id AS origin_molecule_id, {rounded_mean("abs(t.alogp - s.alogp)")} AS avg_lipophilicity_difference
FROM {LISTS_WITH_PROPERTIES} GROUP BY source_id
"""
