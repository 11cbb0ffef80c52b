-- Workflows with no nodes or no runs ever.
WITH s AS (SELECT *, (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY' THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS nc FROM workflow_entity),
j AS (SELECT s.id, s.name, s.active, s.nc, s.createdAt, s.updatedAt, count(e.id)::BIGINT AS execution_count, max(e.startedAt) AS last_execution
  FROM s LEFT JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = s.id GROUP BY s.id, s.name, s.active, s.nc, s.createdAt, s.updatedAt)
SELECT id, name, active, nc AS node_count, execution_count, last_execution, createdAt, updatedAt
FROM j WHERE nc = 0 OR execution_count = 0 ORDER BY updatedAt DESC, id
