"""DuckDB reference query for the ``probes_to_mart`` job."""

from molkin.plans.mart_sql import DIMENSION_CANDIDATES_CTE
from molkin.plans.probe_search_sql import PROBE_SCORES_CTE, top_ten_sql
from molkin.schemas import TIE_FLAG

PROBE_FACTS = f"""
WITH {PROBE_SCORES_CTE}, {DIMENSION_CANDIDATES_CTE}
SELECT source_id, target_id, score AS tanimoto_similarity, {TIE_FLAG},
       s.alogp AS source_alogp, t.alogp AS target_alogp, t.molecule_type AS target_molecule_type
FROM ({top_ten_sql("scores")})
JOIN described s ON s.molecule_id = source_id JOIN described t ON t.molecule_id = target_id
"""
