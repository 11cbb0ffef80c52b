-- Runs, successes, failures and failure rate per workflow and trigger mode over thirty days.
WITH j AS (
  SELECT e.workflowId, w.name AS workflow_name, e.mode, count(*)::BIGINT AS runs,
         sum(CASE WHEN e.finished = true THEN 1 ELSE 0 END)::BIGINT AS successful,
         sum(CASE WHEN e.finished = false THEN 1 ELSE 0 END)::BIGINT AS failed
  FROM workflow_entity w JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = w.id
  WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY e.workflowId, w.name, e.mode)
SELECT workflowId, workflow_name, mode, runs, successful, failed,
       (((20000 * failed::HUGEINT + runs) // (2 * runs)) / 100.0)::DOUBLE AS failure_rate_percent
FROM j ORDER BY workflowId, mode
