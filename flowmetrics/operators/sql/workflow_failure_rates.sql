-- The ten workflows with the highest share of unfinished runs in the last week (five runs or more).
WITH j AS (
  SELECT w.id, w.name, count(*)::BIGINT AS total_executions,
         sum(CASE WHEN e.finished = false THEN 1 ELSE 0 END)::BIGINT AS failed_executions
  FROM workflow_entity w JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = w.id
  WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY GROUP BY w.id, w.name HAVING count(*) >= 5)
SELECT id, name, total_executions, failed_executions,
       (((20000 * failed_executions::HUGEINT + total_executions) // (2 * total_executions)) / 100.0)::DOUBLE AS failure_rate_percent
FROM j ORDER BY failure_rate_percent DESC, id LIMIT 10
