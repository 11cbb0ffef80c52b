-- Longest and current runs of consecutive failures per workflow over thirty days.
WITH r AS (SELECT id, workflowId, finished, startedAt FROM (SELECT DISTINCT * FROM execution_entity)
  WHERE workflowId IS NOT NULL AND finished IS NOT NULL AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
o AS (SELECT *, sum(CASE WHEN finished THEN 1 ELSE 0 END) OVER (PARTITION BY workflowId ORDER BY startedAt, id ROWS UNBOUNDED PRECEDING) AS k FROM r),
s AS (SELECT workflowId, k, count(*) AS len FROM o WHERE NOT finished GROUP BY 1, 2),
t AS (SELECT workflowId, count(*)::BIGINT AS runs, sum(CASE WHEN finished THEN 1 ELSE 0 END) AS oks,
  max(CASE WHEN finished THEN startedAt END) AS last_success FROM r GROUP BY 1)
SELECT t.workflowId, t.runs, coalesce(max(s.len), 0)::BIGINT AS longest_failure_streak,
  coalesce(max(CASE WHEN s.k = t.oks THEN s.len END), 0)::BIGINT AS current_failure_streak, t.last_success
FROM t LEFT JOIN s ON s.workflowId = t.workflowId GROUP BY t.workflowId, t.runs, t.last_success
ORDER BY current_failure_streak DESC, t.workflowId
