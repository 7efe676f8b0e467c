"""DuckDB SQL equivalents of the mart serving jobs' results, excluding surrogate keys."""

from molkin.plans.dictionary_sql import CLEAN_DICTIONARY
from molkin.plans.extraction_sql import UPSERTED_PROPERTIES
from molkin.plans.mart_sql import (
    DIMENSION_WITHOUT_KEYS,
    FACTS_WITHOUT_KEYS,
    LIPOPHILICITY_DIFFERENCES,
    MEAN_SIMILARITIES,
)

SOURCE_SUMMARIES = f"""
WITH facts AS ({FACTS_WITHOUT_KEYS})
SELECT origin_molecule_id, molecule_type, alogp, mean_similarity, avg_lipophilicity_difference,
    (SELECT count(*) FROM facts WHERE source_id = means.origin_molecule_id) AS n_facts,
    (SELECT count(*) FROM facts WHERE target_id = means.origin_molecule_id) AS n_as_target,
    (SELECT first(target_id ORDER BY tanimoto_similarity DESC, target_id) FROM facts
     WHERE source_id = means.origin_molecule_id AND target_id <> source_id AND tanimoto_similarity BETWEEN 0 AND 1)
        AS best_target_id
FROM ({MEAN_SIMILARITIES}) means
LEFT JOIN ({LIPOPHILICITY_DIFFERENCES}) USING (origin_molecule_id)
LEFT JOIN ({DIMENSION_WITHOUT_KEYS}) ON molecule_id = origin_molecule_id
"""

LOADED_DIMENSION_WITHOUT_KEYS = f"""
WITH earlier AS ({DIMENSION_WITHOUT_KEYS}),
later AS (
    SELECT molecule_id, molecule_type, mw_freebase, alogp, psa, cx_logp, molecular_species, full_mwt,
           aromatic_rings::DOUBLE AS aromatic_rings, heavy_atoms::DOUBLE AS heavy_atoms
    FROM ({UPSERTED_PROPERTIES}) JOIN ({CLEAN_DICTIONARY}) USING (molecule_id)
    WHERE molecule_id IN (SELECT unnest([source_id, target_id]) FROM molecule_similarities)),
gained AS (
    SELECT source_id AS molecule_id, count(*) AS n FROM molecule_similarities
    WHERE source_id IN (SELECT molecule_id FROM later) AND target_id IN (SELECT molecule_id FROM later)
      AND NOT (source_id IN (SELECT molecule_id FROM earlier) AND target_id IN (SELECT molecule_id FROM earlier))
    GROUP BY ALL)
SELECT later.*,
    CASE WHEN molecule_id NOT IN (SELECT molecule_id FROM earlier) THEN 'added'
         WHEN molecule_id IN (SELECT molecule_id FROM (FROM later EXCEPT FROM earlier)) THEN 'changed'
         ELSE 'unchanged' END AS action,
    coalesce(n, 0) AS n_new_facts
FROM later LEFT JOIN gained USING (molecule_id)
"""
