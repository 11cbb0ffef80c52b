-- Bursts of runs per workflow separated by more than thirty minutes, over the last week.
WITH r AS (SELECT id, workflowId, finished, startedAt FROM (SELECT DISTINCT * FROM execution_entity)
  WHERE workflowId IS NOT NULL AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY AND startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
l AS (SELECT *, lag(startedAt) OVER (PARTITION BY workflowId ORDER BY startedAt, id) AS p FROM r),
n AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(startedAt) - epoch_us(p) > 1800000000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY workflowId ORDER BY startedAt, id ROWS UNBOUNDED PRECEDING) AS s FROM l)
SELECT workflowId, min(startedAt) AS session_start, max(startedAt) AS session_end, count(*)::BIGINT AS runs,
  sum(CASE WHEN finished = false THEN 1 ELSE 0 END)::BIGINT AS failed
FROM n GROUP BY workflowId, s ORDER BY workflowId, session_start
