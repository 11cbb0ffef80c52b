-- Nearest-rank median and 95th percentile duration of stopped runs per UTC day and workflow.
WITH r AS (SELECT workflowId, (startedAt AT TIME ZONE 'UTC')::DATE AS day,
  ((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)) AS d FROM (SELECT DISTINCT * FROM execution_entity)
  WHERE stoppedAt IS NOT NULL AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND workflowId IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY workflowId, day ORDER BY d) AS rk, count(*) OVER (PARTITION BY workflowId, day) AS n FROM r)
SELECT day, workflowId, max(n)::BIGINT AS runs, max(CASE WHEN rk = ceil(n * 0.5) THEN d END)::BIGINT AS p50_seconds,
  max(CASE WHEN rk = (n * 95 + 99) // 100 THEN d END)::BIGINT AS p95_seconds
FROM k GROUP BY day, workflowId ORDER BY day, workflowId
