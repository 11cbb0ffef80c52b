-- Failed runs per UTC day and normalised error message over the last thirty days, with the
-- message's failed runs on the day before and the first day it occurs.
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM execution_entity) WHERE finished = false AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND json_valid(data)
  AND json_type(data::JSON) = 'OBJECT' AND json_type(data::JSON, '$.resultData.error.message') = 'VARCHAR'),
d AS (SELECT (startedAt AT TIME ZONE 'UTC')::DATE AS day, workflowId,
  lower(trim(regexp_replace(json_extract_string(data::JSON, '$.resultData.error.message'), '\s+', ' ', 'g'))) AS error_message FROM r),
g AS (SELECT day, error_message, count(*)::BIGINT AS failed_runs, count(DISTINCT workflowId)::BIGINT AS workflows FROM d GROUP BY 1, 2)
SELECT g.day, g.error_message, g.failed_runs, g.workflows, coalesce(p.failed_runs, 0)::BIGINT AS previous_day_runs,
  min(g.day) OVER (PARTITION BY g.error_message) AS first_day
FROM g LEFT JOIN g p ON p.error_message = g.error_message AND p.day = g.day - 1
ORDER BY g.day, g.error_message
