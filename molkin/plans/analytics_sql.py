"""DuckDB reference queries for the analytics jobs."""

from molkin.plans.dictionary_sql import MOLECULE_TYPES_CTE
from molkin.plans.fingerprinting_sql import LIBRARY_CTE
from molkin.plans.mart_sql import (
    DIMENSION_CANDIDATES_CTE,
    PAIR_IN_DIMENSION,
    LISTS_WITH_PROPERTIES,
)
from molkin.schemas import NUMERIC_PROPERTIES, TIE_FLAG

_FINITE_ALOGP_CTE = "known AS (SELECT molecule_id, alogp FROM compound_properties WHERE isfinite(alogp))"
_COMPARED_PROPERTIES = [
    "mw_freebase",
    "alogp",
    "psa",
    "cx_logp",
    "full_mwt",
    "aromatic_rings",
    "heavy_atoms",
]

RESCORED_PAIRS = f"""
WITH {LIBRARY_CTE},
pairs AS (
    SELECT source_id, target_id, max(tanimoto_similarity) FILTER (tanimoto_similarity BETWEEN 0 AND 1) AS listed_score
    FROM molecule_similarities WHERE source_id IS NOT NULL AND target_id IS NOT NULL GROUP BY ALL)
SELECT pairs.*, bit_count(s.bits & t.bits)::DOUBLE / nullif(bit_count(s.bits | t.bits), 0) AS current_score,
       current_score - listed_score AS score_change
FROM pairs LEFT JOIN library s ON s.molecule_id = source_id LEFT JOIN library t ON t.molecule_id = target_id
"""

PROPERTY_PROFILE = f"""
WITH {MOLECULE_TYPES_CTE},
cells AS (
    SELECT molecule_type, unnest({list(NUMERIC_PROPERTIES)}) AS property,
           unnest([{", ".join(NUMERIC_PROPERTIES)}]) AS stored
    FROM compound_properties LEFT JOIN types USING (molecule_id))
SELECT molecule_type, property, count(x) AS n_values, count(*) - count(x) AS n_missing, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value, stddev_samp(x) AS std_value
FROM (SELECT *, CASE WHEN isfinite(stored) THEN stored END AS x FROM cells) GROUP BY molecule_type, property
"""

NEIGHBOUR_DIFFERENCES = f"""
WITH cells AS (
    SELECT source_id, unnest({_COMPARED_PROPERTIES}) AS property,
           unnest([{", ".join(f"abs(t.{name}::DOUBLE - s.{name})" for name in _COMPARED_PROPERTIES)}]) AS difference
    FROM {LISTS_WITH_PROPERTIES})
SELECT source_id, property, count(x) AS n_pairs, avg(x) AS mean_difference, max(x) AS max_difference
FROM (SELECT *, CASE WHEN isfinite(difference) THEN difference END AS x FROM cells) GROUP BY source_id, property
"""

FACT_ROLLUP = f"""
WITH {DIMENSION_CANDIDATES_CTE}
SELECT (3 - bit_count(grouping(molecule_type, molecular_species, aromatic_rings)))::INT AS level,
       molecule_type, molecular_species, aromatic_rings, count(*) AS n_facts, count(DISTINCT source_id) AS n_sources,
       count(*) FILTER ({TIE_FLAG}) AS n_flagged,
       avg(tanimoto_similarity) FILTER (isfinite(tanimoto_similarity)) AS mean_similarity
FROM (FROM molecule_similarities WHERE {PAIR_IN_DIMENSION}) JOIN described ON molecule_id = source_id
GROUP BY ROLLUP (molecule_type, molecular_species, aromatic_rings) HAVING count(*) > 0
"""

CLIFFS = f"""
WITH {_FINITE_ALOGP_CTE},
pairs AS (
    SELECT least(source_id, target_id) AS id_a, greatest(source_id, target_id) AS id_b,
           max(tanimoto_similarity) AS score
    FROM molecule_similarities WHERE source_id <> target_id AND tanimoto_similarity BETWEEN 0.7 AND 1 GROUP BY ALL)
SELECT pairs.*, abs(a.alogp - b.alogp) AS alogp_difference, alogp_difference / nullif(1 - score, 0) AS cliff_index
FROM pairs JOIN known a ON a.molecule_id = id_a JOIN known b ON b.molecule_id = id_b
WHERE alogp_difference >= 2 - 1e-9
"""

BIT_SUMMARY = f"""
WITH {LIBRARY_CTE}, {_FINITE_ALOGP_CTE},
cells AS (
    SELECT alogp, unnest(range(2048)) AS place, unnest(string_split(fingerprint, '')) = '1' AS is_set
    FROM library LEFT JOIN known USING (molecule_id))
SELECT place::INT AS "bit", count(*) FILTER (is_set) AS n_molecules, avg(is_set::INT) AS share,
       avg(alogp) FILTER (is_set) AS mean_alogp_set, avg(alogp) FILTER (NOT is_set) AS mean_alogp_unset
FROM range(2048) places(place) LEFT JOIN cells USING (place) GROUP BY place
"""

ALOGP_FROM_NEIGHBOURS = f"""
WITH {_FINITE_ALOGP_CTE},
links AS (
    SELECT source_id, target_id, max(tanimoto_similarity) AS weight FROM molecule_similarities
    WHERE source_id <> target_id AND tanimoto_similarity > 0 AND tanimoto_similarity <= 1 GROUP BY ALL)
SELECT source_id, count(*) AS n_neighbours, sum(weight * t.alogp) / sum(weight) AS estimated_alogp,
       s.alogp AS stored_alogp
FROM links JOIN known t ON t.molecule_id = target_id LEFT JOIN known s ON s.molecule_id = source_id GROUP BY ALL
"""
