"""DuckDB SQL for the final state of the alert table. The final probe lists match the batch search."""

from molkin.plans.fingerprinting_sql import LIBRARY_CTE
from molkin.plans.probe_search_sql import SOURCES_CTE

ALERTS = f"""
WITH {LIBRARY_CTE}, {SOURCES_CTE}, arrived AS (SELECT *, fingerprint::BIT AS bits FROM valid_rows)
SELECT DISTINCT source_id, molecule_id, chunk_no, written_at AT TIME ZONE 'UTC' AS written_at,
       bit_count(s.bits & t.bits)::DOUBLE / nullif(bit_count(s.bits | t.bits), 0) AS score
FROM sources s JOIN arrived t ON source_id <> molecule_id WHERE score >= 0.7
"""
