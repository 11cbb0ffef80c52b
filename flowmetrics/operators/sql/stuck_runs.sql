-- Runs at least a day old that neither stopped, wait nor succeeded.
SELECT e.id, e.workflowId, w.name AS workflow_name, e.startedAt, e.mode,
       ((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(e.startedAt)) // 3600000000)::BIGINT AS age_hours
FROM (SELECT DISTINCT * FROM execution_entity) e LEFT JOIN workflow_entity w ON e.workflowId = w.id
WHERE e.stoppedAt IS NULL AND e.waitTill IS NULL AND coalesce(e.finished, false) = false
  AND e.startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 24 HOUR
ORDER BY e.startedAt, e.id
