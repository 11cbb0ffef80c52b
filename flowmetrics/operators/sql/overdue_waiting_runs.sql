-- Paused runs past their resume time, per workflow id.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM execution_entity) WHERE coalesce(finished, false) = false AND waitTill < TIMESTAMPTZ '2024-06-01 00:00:00+00'),
g AS (SELECT workflowId, count(*)::BIGINT AS overdue_runs, min(waitTill) AS oldest_wait_till FROM c GROUP BY workflowId)
SELECT g.workflowId, w.name AS workflow_name, overdue_runs, oldest_wait_till,
       ((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(oldest_wait_till)) // 3600000000)::BIGINT AS max_overdue_hours
FROM g LEFT JOIN workflow_entity w ON g.workflowId = w.id
ORDER BY overdue_runs DESC, g.workflowId NULLS FIRST
