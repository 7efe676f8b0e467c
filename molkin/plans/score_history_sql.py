"""DuckDB reference queries for the score history jobs that return exact results."""

from molkin.plans.probe_search_sql import RANK, top_ten_sql

CURRENT_SCORES_CTE = """
newest_runs AS (SELECT source_id, max(run_id) AS run_id FROM score_rows GROUP BY source_id),
file_scores AS (
    SELECT source_id, target_id, run_id, max(score) AS score FROM score_rows
    WHERE target_id IS NOT NULL AND isfinite(score) AND score BETWEEN 0 AND 1 GROUP BY ALL),
current_scores AS (FROM file_scores SEMI JOIN newest_runs USING (source_id, run_id))
"""

LATEST_TOP_TEN = f"WITH {CURRENT_SCORES_CTE} {top_ten_sql('current_scores')}"

CONSOLIDATED_SCORES = f"""
WITH {CURRENT_SCORES_CTE}
SELECT *, {RANK} AS rank, cume_dist() OVER (PARTITION BY source_id ORDER BY score DESC) AS share_at_least
FROM current_scores
"""

HIT_SIGNIFICANCE = f"""
WITH {CURRENT_SCORES_CTE}
SELECT source_id, count(*) AS n_targets, first(c.target_id ORDER BY c.score DESC, c.target_id) AS target_id,
       max(c.score) AS score, avg(c.score) AS mean_score,
       CASE WHEN min(c.score) < max(c.score) THEN (max(c.score) - avg(c.score)) / stddev_samp(c.score) END AS z_score
FROM current_scores c WHERE source_id <> c.target_id GROUP BY source_id
"""

LIST_DRIFT = f"""
WITH {CURRENT_SCORES_CTE},
listed AS (
    FROM file_scores QUALIFY row_number() OVER (PARTITION BY source_id, run_id ORDER BY score DESC, target_id) <= 10),
runs AS (
    SELECT source_id, run_id, count(*) AS n, lag(run_id) OVER w AS previous_run_id, lag(count(*)) OVER w AS n_before
    FROM listed GROUP BY source_id, run_id WINDOW w AS (PARTITION BY source_id ORDER BY run_id))
SELECT r.source_id, r.run_id, previous_run_id, count(b.score)::INT AS n_kept, (n - n_kept)::INT AS n_entered,
       (n_before - n_kept)::INT AS n_left, max(abs(a.score - b.score)) AS max_score_change
FROM runs r
JOIN listed a ON a.source_id = r.source_id AND a.run_id = r.run_id
LEFT JOIN listed b ON b.source_id = r.source_id AND b.run_id = previous_run_id AND b.target_id = a.target_id
WHERE previous_run_id IS NOT NULL GROUP BY r.source_id, r.run_id, previous_run_id, n, n_before
"""
