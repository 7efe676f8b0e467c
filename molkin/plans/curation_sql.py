"""DuckDB reference queries for the curation jobs."""

from molkin.schemas import TIE_FLAG

PURGED_ROWS = """
WITH retired AS (SELECT entity_id FROM id_lookup WHERE status <> 'ACTIVE'),
owned(table_name, owner_id, other_id) AS (
    SELECT 'molecule_dictionary', molecule_id, molecule_id FROM molecule_dictionary
    UNION ALL SELECT 'compound_structures', molecule_id, molecule_id FROM compound_structures
    UNION ALL SELECT 'compound_properties', molecule_id, molecule_id FROM compound_properties
    UNION ALL SELECT 'fingerprints', molecule_id, molecule_id FROM fingerprints
    UNION ALL SELECT 'score_rows', source_id, target_id FROM score_rows
    UNION ALL SELECT 'molecule_similarities', source_id, target_id FROM molecule_similarities),
judged AS (
    SELECT *, (owner_id IN (FROM retired)) IS TRUE AS owner_retired,
           (owner_id IN (FROM retired) OR other_id IN (FROM retired)) IS TRUE AS is_removed
    FROM owned)
SELECT table_name, owner_id, owner_retired, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (NOT is_removed) AS n_kept
FROM judged GROUP BY ALL HAVING n_removed > 0
"""

LIST_AUDIT = f"""
WITH judged AS (
    SELECT *, (target_id IS NOT NULL AND tanimoto_similarity BETWEEN 0 AND 1) IS TRUE AS is_valid
    FROM molecule_similarities WHERE source_id IS NOT NULL),
entries AS (
    SELECT source_id, target_id, max(tanimoto_similarity) AS score, bool_or({TIE_FLAG}) AS is_flagged
    FROM judged WHERE is_valid GROUP BY ALL),
sources AS (
    SELECT source_id, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
           count(DISTINCT target_id) FILTER (is_valid) AS n_targets, lowest
    FROM judged LEFT JOIN (SELECT source_id, min(score) AS lowest FROM entries GROUP BY ALL) USING (source_id)
    GROUP BY ALL),
witnesses AS (
    SELECT theirs.target_id AS source_id, theirs.score AS their_score, own.score
    FROM entries theirs LEFT JOIN entries own ON own.source_id = theirs.target_id AND own.target_id = theirs.source_id)
SELECT source_id, n_rows, n_invalid, n_targets,
    (SELECT count(*) FROM entries WHERE source_id = s.source_id AND is_flagged AND score > lowest) AS n_wrong_flags,
    (SELECT count(*) FROM witnesses WHERE source_id = s.source_id AND abs(score - their_score) > 1e-9) AS n_asymmetric,
    (SELECT count(*) FROM witnesses WHERE source_id = s.source_id AND score IS NULL AND their_score - lowest > 1e-9)
        AS n_missed
FROM sources s
"""
