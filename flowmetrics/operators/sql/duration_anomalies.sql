-- Recent stopped runs slower than the nearest-rank 99th percentile of their workflow's prior 30 days.
WITH r AS (SELECT id, workflowId, startedAt, ((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)) AS d FROM (SELECT DISTINCT * FROM execution_entity) WHERE stoppedAt IS NOT NULL AND workflowId IS NOT NULL),
h AS (SELECT workflowId, d, row_number() OVER (PARTITION BY workflowId ORDER BY d) AS rk, count(*) OVER (PARTITION BY workflowId) AS n
  FROM r WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 37 DAY AND startedAt < TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY),
t AS (SELECT workflowId, max(CASE WHEN rk = (99 * n + 99) // 100 THEN d END) AS threshold_seconds FROM h GROUP BY 1 HAVING max(n) >= 20)
SELECT r.id, r.workflowId, r.startedAt, r.d::BIGINT AS duration_seconds, t.threshold_seconds::BIGINT AS threshold_seconds
FROM r JOIN t ON t.workflowId = r.workflowId
WHERE r.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY AND r.startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND r.d > t.threshold_seconds
ORDER BY r.startedAt DESC, r.id
