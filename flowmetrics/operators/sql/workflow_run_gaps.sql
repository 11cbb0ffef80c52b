-- Longest silence between consecutive starts per active workflow with two or more runs.
WITH r AS (SELECT id, workflowId, startedAt FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
l AS (SELECT *, (epoch_us(startedAt) - epoch_us(lag(startedAt) OVER (PARTITION BY workflowId ORDER BY startedAt, id))) // 1000000 AS gap FROM r),
m AS (SELECT workflowId, max(gap) AS mg FROM l GROUP BY workflowId),
g AS (SELECT l.workflowId, count(*)::BIGINT AS runs, max(gap)::BIGINT AS longest_gap_seconds,
  min(CASE WHEN gap = m.mg THEN startedAt END) AS gap_ends_at, max(startedAt) AS last
  FROM l JOIN m ON m.workflowId = l.workflowId GROUP BY l.workflowId HAVING count(*) >= 2)
SELECT g.workflowId AS id, runs, longest_gap_seconds, gap_ends_at, ((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(last)) // 1000000)::BIGINT AS seconds_since_last
FROM g JOIN workflow_entity w ON w.id = g.workflowId AND w.active = true ORDER BY longest_gap_seconds DESC, id
