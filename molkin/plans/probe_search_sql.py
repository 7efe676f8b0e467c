"""DuckDB reference queries for the probe searches, using brute-force scoring of all pairs."""

from molkin.plans.fingerprinting_sql import IS_VALID_FINGERPRINT, LIBRARY_CTE
from molkin.schemas import TIE_FLAG

SOURCES_CTE = f"""
valid_probes AS MATERIALIZED (SELECT * FROM probes WHERE source_id IS NOT NULL AND {IS_VALID_FINGERPRINT}),
sources AS (SELECT source_id, arg_max(fingerprint, probe_no)::BIT AS bits FROM valid_probes GROUP BY source_id)
"""

# Requires the ``sources`` and ``library`` CTEs.
PAIR_SCORES_CTE = """
scores AS (
    SELECT source_id, molecule_id AS target_id, bit_count(s.bits) AS n_source, bit_count(t.bits) AS n_target,
           bit_count(s.bits & t.bits)::INT AS n_common, n_source + n_target - n_common AS n_either,
           n_common::DOUBLE / n_either AS score
    FROM sources s JOIN library t ON bit_count(s.bits) + bit_count(t.bits) > 0)
"""

PROBE_SCORES_CTE = f"{LIBRARY_CTE}, {SOURCES_CTE}, {PAIR_SCORES_CTE}"

RANK = "row_number() OVER (PARTITION BY source_id ORDER BY score DESC, target_id)"


def top_ten_sql(relation: str) -> str:
    """Build a query for the top ten rows per source, each flagged if more than ten rows score at least as high."""
    return f"""
    SELECT source_id, target_id, score, ({RANK})::INT AS rank,
           count(*) OVER (PARTITION BY source_id ORDER BY score DESC) > 10 AS {TIE_FLAG}
    FROM {relation} QUALIFY rank <= 10"""


RANKED_SCORES = f"WITH {PROBE_SCORES_CTE} SELECT source_id, target_id, n_common, score, {RANK} AS rank FROM scores"

NEAREST_TEN = f"WITH {PROBE_SCORES_CTE} {top_ten_sql('scores')}"

CLOSE_HITS = f"""
WITH {PROBE_SCORES_CTE}
SELECT source_id, target_id, score, count(*) OVER (PARTITION BY source_id) AS n_hits FROM scores WHERE score >= 0.7
"""

NEAREST_ELIGIBLE = f"""
WITH {PROBE_SCORES_CTE},
eligible AS (
    SELECT * FROM scores
    WHERE source_id <> target_id
      AND target_id IN (SELECT molecule_id FROM compound_properties WHERE num_ro5_violations = 0)
      AND target_id IN (SELECT entity_id FROM id_lookup GROUP BY entity_id HAVING bool_and(status = 'ACTIVE')))
{top_ten_sql("eligible")}
"""

NEAREST_PARENTS = f"""
WITH {PROBE_SCORES_CTE},
parents AS (SELECT molecule_id, min(parent_id) AS parent FROM molecule_dictionary GROUP BY molecule_id),
representatives AS (
    SELECT source_id, coalesce(t.parent, target_id) AS parent_id, target_id, score
    FROM scores LEFT JOIN parents s ON s.molecule_id = source_id LEFT JOIN parents t ON t.molecule_id = target_id
    WHERE coalesce(s.parent, source_id) <> parent_id
    QUALIFY row_number() OVER (PARTITION BY source_id, parent_id ORDER BY score DESC, target_id) = 1)
SELECT *, ({RANK})::INT AS rank FROM representatives QUALIFY rank <= 10
"""

CONTAINING_TARGETS = f"""
WITH {PROBE_SCORES_CTE}
SELECT source_id, target_id, n_common::DOUBLE / n_source AS containment, (n_target - n_common)::INT AS n_extra
FROM scores WHERE n_source > 0 AND 5 * n_common >= 4 * n_source
"""

FUSED_RANKING = f"""
WITH {PROBE_SCORES_CTE},
targets AS (
    SELECT target_id, first(source_id ORDER BY score DESC, source_id) AS best_source_id,
           max(score) AS best_score, avg(score) AS mean_score
    FROM scores WHERE target_id NOT IN (SELECT source_id FROM sources) GROUP BY target_id)
SELECT *, (row_number() OVER (ORDER BY best_score DESC, target_id))::INT AS rank FROM targets QUALIFY rank <= 500
"""

SCORE_HISTOGRAM = f"""
WITH {PROBE_SCORES_CTE},
buckets AS (
    SELECT source_id, least(20 * n_common // n_either, 19)::INT AS bucket, count(*) AS n_targets
    FROM scores GROUP BY ALL)
SELECT *, (sum(n_targets) OVER (PARTITION BY source_id ORDER BY bucket DESC))::BIGINT AS n_at_least FROM buckets
"""
