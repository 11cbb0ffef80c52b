-- The ten most-run workflows of the last thirty days.
WITH j AS (
  SELECT w.id, w.name, w.active, count(*)::BIGINT AS execution_count,
         sum(CASE WHEN e.finished = true THEN 1 ELSE 0 END)::BIGINT AS successful_runs
  FROM workflow_entity w JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = w.id
  WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY w.id, w.name, w.active)
SELECT id, name, execution_count, successful_runs,
       (((20000 * successful_runs::HUGEINT + execution_count) // (2 * execution_count)) / 100.0)::DOUBLE AS success_rate, active
FROM j ORDER BY execution_count DESC, id LIMIT 10
