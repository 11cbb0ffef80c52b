-- Run-weighted duration of stopped runs in four size bands over thirty days.
WITH s AS (SELECT id, (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY' THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS nc FROM workflow_entity),
j AS (SELECT s.nc, ((epoch_us(e.stoppedAt) // 1000000) - (epoch_us(e.startedAt) // 1000000)) AS d
  FROM s JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = s.id WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND e.stoppedAt IS NOT NULL),
b AS (SELECT d, CASE WHEN nc BETWEEN 1 AND 5 THEN '1-5 nodes' WHEN nc BETWEEN 6 AND 10 THEN '6-10 nodes'
  WHEN nc BETWEEN 11 AND 20 THEN '11-20 nodes' ELSE '20+ nodes' END AS complexity_level FROM j)
SELECT complexity_level, count(*)::BIGINT AS execution_count,
  (sign(sum(d)) * ((200 * abs(sum(d)::HUGEINT) + count(*)) // (2 * count(*))) / 100.0)::DOUBLE AS avg_duration_seconds,
  min(d)::BIGINT AS min_duration_seconds, max(d)::BIGINT AS max_duration_seconds
FROM b GROUP BY complexity_level ORDER BY avg_duration_seconds DESC, complexity_level
