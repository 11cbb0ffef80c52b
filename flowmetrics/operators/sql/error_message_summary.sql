-- Failed runs of the last thirty days per normalised error message.
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM execution_entity) WHERE finished = false AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND json_valid(data)
  AND json_type(data::JSON) = 'OBJECT' AND json_type(data::JSON, '$.resultData.error.message') = 'VARCHAR')
SELECT lower(trim(regexp_replace(json_extract_string(data::JSON, '$.resultData.error.message'), '\s+', ' ', 'g'))) AS error_message,
  count(*)::BIGINT AS failed_runs, count(DISTINCT workflowId)::BIGINT AS workflows, max(startedAt) AS last_seen
FROM r GROUP BY 1 ORDER BY failed_runs DESC, error_message
