-- Failed runs of the last thirty days per workflow and the node named in the payload's error,
-- with the type of the workflow's first node bearing that name.
WITH r AS (SELECT workflowId, json_extract_string(data::JSON, '$.resultData.error.node') AS node_name
  FROM (SELECT DISTINCT * FROM execution_entity)
  WHERE finished = false AND startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND json_valid(data)
    AND json_type(data::JSON) = 'OBJECT' AND json_type(data::JSON, '$.resultData.error.node') = 'VARCHAR'),
w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id AS workflow_id, unnest(l) AS n, unnest(range(len(l))) AS node_index FROM w),
t AS (SELECT workflow_id, json_extract_string(n, '$.name') AS node_name, first(json_extract_string(n, '$.type') ORDER BY node_index) AS node_type
  FROM n WHERE json_extract_string(n, '$.name') IS NOT NULL GROUP BY 1, 2)
SELECT r.workflowId, e.name AS workflow_name, r.node_name, t.node_type, count(*)::BIGINT AS failed_runs
FROM r JOIN workflow_entity e ON e.id = r.workflowId LEFT JOIN t ON t.workflow_id = r.workflowId AND t.node_name = r.node_name
GROUP BY r.workflowId, e.name, r.node_name, t.node_type ORDER BY failed_runs DESC, r.workflowId, r.node_name
