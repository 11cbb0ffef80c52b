-- Per workflow, stored payloads its own settings say need not be kept.
WITH s AS (SELECT id, name,
  CASE WHEN json_valid(settings) AND json_type(settings::JSON, '$.saveDataErrorExecution') = 'VARCHAR' THEN json_extract_string(settings::JSON, '$.saveDataErrorExecution') END AS se,
  CASE WHEN json_valid(settings) AND json_type(settings::JSON, '$.saveDataSuccessExecution') = 'VARCHAR' THEN json_extract_string(settings::JSON, '$.saveDataSuccessExecution') END AS ss
  FROM workflow_entity)
SELECT s.id, s.name, count(*)::BIGINT AS removable_runs, sum(length(e.data))::BIGINT AS removable_chars, min(e.startedAt) AS oldest_removable
FROM s JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = s.id
WHERE e.data IS NOT NULL AND ((e.finished = true AND s.ss = 'none') OR (e.finished = false AND s.se = 'none'))
GROUP BY s.id, s.name ORDER BY removable_chars DESC, s.id
