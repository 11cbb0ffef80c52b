-- The twenty most recently edited workflows with age at last edit and recent runs.
WITH top AS (SELECT * FROM workflow_entity WHERE updatedAt > createdAt ORDER BY updatedAt DESC, id LIMIT 20)
SELECT t.id, t.name, t.active, t.createdAt, t.updatedAt,
  ((epoch_us(t.updatedAt) - epoch_us(t.createdAt)) // 86400000000)::BIGINT AS days_since_creation,
  count(e.id)::BIGINT AS execution_count_last_30_days
FROM top t LEFT JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = t.id AND e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY t.id, t.name, t.active, t.createdAt, t.updatedAt ORDER BY t.updatedAt DESC, t.id
