-- Runs per day and first and last start per workflow over thirty days.
SELECT w.name, count(*)::BIGINT AS total_executions, (((200 * count(*)::HUGEINT + 30) // 60) / 100.0)::DOUBLE AS avg_executions_per_day,
       min(e.startedAt) AS first_execution, max(e.startedAt) AS last_execution
FROM workflow_entity w JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = w.id
WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY w.id, w.name
ORDER BY avg_executions_per_day DESC, w.id
