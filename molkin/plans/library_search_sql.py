"""DuckDB reference queries for the exact library-wide searches, using brute-force all-pairs scoring."""

from molkin.plans.fingerprinting_sql import LIBRARY_CTE
from molkin.plans.probe_search_sql import PAIR_SCORES_CTE, top_ten_sql

_LIBRARY_SCORES_CTE = f"{LIBRARY_CTE}, sources AS (SELECT molecule_id AS source_id, bits FROM library), {PAIR_SCORES_CTE}"

NEAREST_NEIGHBOURS = f"WITH {_LIBRARY_SCORES_CTE} {top_ten_sql('(FROM scores WHERE source_id <> target_id)')}"

CLOSE_PAIRS = f"""
WITH {_LIBRARY_SCORES_CTE}
SELECT source_id AS id_a, target_id AS id_b, n_common, score FROM scores WHERE source_id < target_id AND score >= 0.7
"""

NOVELTY = f"""
WITH {_LIBRARY_SCORES_CTE},
recent AS (
    SELECT molecule_id FROM fingerprints SEMI JOIN library USING (molecule_id) GROUP BY molecule_id
    HAVING min(written_at) > (SELECT max(written_at) FROM fingerprints) - INTERVAL 720 HOURS),
analogues AS (SELECT * FROM scores WHERE score >= 0.7 AND target_id NOT IN (FROM recent))
SELECT molecule_id, count(target_id) AS n_analogues,
       first(target_id ORDER BY analogues.score DESC, target_id) AS nearest_id, max(score) AS score
FROM recent LEFT JOIN analogues ON source_id = molecule_id GROUP BY molecule_id
"""
