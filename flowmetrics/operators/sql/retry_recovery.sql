-- Per workflow, failed runs of the last thirty days and the wait until the next successful run.
WITH r AS (SELECT id, workflowId, finished, startedAt FROM (SELECT DISTINCT * FROM execution_entity)
  WHERE workflowId IS NOT NULL AND finished IS NOT NULL AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY
    AND startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
n AS (SELECT *, min(CASE WHEN finished THEN startedAt END) OVER (PARTITION BY workflowId ORDER BY startedAt, id
  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success FROM r),
f AS (SELECT workflowId, (epoch_us(next_success) - epoch_us(startedAt)) // 1000000 AS w FROM n WHERE NOT finished)
SELECT workflowId, count(*)::BIGINT AS failed_runs, count(CASE WHEN w <= 86400 THEN 1 END)::BIGINT AS recovered_runs,
  count(CASE WHEN w IS NULL THEN 1 END)::BIGINT AS unrecovered_runs,
  CASE WHEN count(w) > 0 THEN (((200 * sum(w)::HUGEINT + count(w)) // (2 * count(w))) / 100.0)::DOUBLE END AS avg_recovery_seconds,
  max(w)::BIGINT AS max_recovery_seconds
FROM f GROUP BY workflowId ORDER BY workflowId
