"""DuckDB SQL for the final state of the score streams."""

from molkin.plans.mart_sql import rounded_mean
from molkin.plans.probe_search_sql import top_ten_sql
from molkin.plans.score_history_sql import CURRENT_SCORES_CTE

TOP_TEN_WITH_RUN = f"WITH {CURRENT_SCORES_CTE} FROM ({top_ten_sql('current_scores')}) JOIN newest_runs USING (source_id)"

RUNNING_MEANS = f"""
SELECT source_id AS origin_molecule_id, count(*) FILTER (isfinite(tanimoto_similarity)) AS n_scores,
       {rounded_mean("tanimoto_similarity")} AS mean_similarity, max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at
FROM molecule_similarities GROUP BY source_id
"""
