-- Run-weighted success rate in four size bands over thirty days.
WITH s AS (SELECT id, (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY' THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS nc FROM workflow_entity),
j AS (SELECT s.id, s.nc, e.finished FROM s JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = s.id WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY),
b AS (SELECT *, CASE WHEN nc BETWEEN 1 AND 5 THEN '1-5 nodes' WHEN nc BETWEEN 6 AND 10 THEN '6-10 nodes'
  WHEN nc BETWEEN 11 AND 20 THEN '11-20 nodes' ELSE '20+ nodes' END AS complexity_level FROM j),
g AS (SELECT complexity_level, count(DISTINCT id)::BIGINT AS workflow_count, count(*)::BIGINT AS total_executions,
  sum(CASE WHEN finished = true THEN 1 ELSE 0 END)::BIGINT AS successful_executions FROM b GROUP BY complexity_level)
SELECT *, (((20000 * successful_executions::HUGEINT + total_executions) // (2 * total_executions)) / 100.0)::DOUBLE AS success_rate_percent
FROM g ORDER BY workflow_count DESC, complexity_level
