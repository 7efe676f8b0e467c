"""DuckDB SQL for the final state of the page streams."""

from molkin.plans.extraction_sql import json_string_field
from molkin.plans.ingest_sql import RESPONSES_CTE

LANDED_RECORDS = f"""
WITH {RESPONSES_CTE}
SELECT fetch_id, record_no, endpoint, page_offset,
       CASE endpoint WHEN 'molecule' THEN {json_string_field("r.record", "molecule_id")}
            ELSE {json_string_field("r.record", "entity_id")} END AS record_id,
       len(json_keys(r.record))::INT AS n_fields, r.record::VARCHAR AS record
FROM all_records r
"""

HOURLY_PROGRESS = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_responses,
       count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (elements IS NULL) AS n_failed,
       coalesce(sum(len(elements)), 0)::BIGINT AS n_records
FROM responses GROUP BY ALL
"""
