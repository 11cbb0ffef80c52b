-- How often a node of one type feeds a node of another type, each end resolved to the
-- workflow's first node of that exact name.
WITH c AS (SELECT id, connections::JSON AS j FROM workflow_entity WHERE json_valid(connections) AND json_type(connections::JSON) = 'OBJECT'),
s AS (SELECT id, j, unnest(json_keys(j)) AS src FROM c),
ch AS (SELECT id, src, json_extract(j, '$."' || src || '"') AS sj FROM s),
cc AS (SELECT id, src, sj, unnest(json_keys(sj)) AS channel FROM ch WHERE json_type(sj) = 'OBJECT'),
ports AS (SELECT id, src, channel, from_json(json_extract(sj, '$."' || channel || '"'), '["json"]') AS pl FROM cc),
p AS (SELECT id, src, channel, unnest(pl) AS port, unnest(range(len(pl))) AS output_index FROM ports),
t AS (SELECT id, src, channel, output_index, unnest(from_json(port, '["json"]')) AS tj FROM p WHERE json_type(port) = 'ARRAY'),
e AS (SELECT id AS workflow_id, src AS source_node, channel, output_index::INTEGER AS output_index,
  json_extract_string(tj, '$.node') AS target_node, json_extract_string(tj, '$.type') AS target_type,
  json_extract(tj, '$.index')::INTEGER AS input_index
FROM t WHERE json_type(tj) <> 'NULL'),
w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id, unnest(l) AS n, unnest(range(len(l))) AS node_index FROM w),
r AS (SELECT id, json_extract_string(n, '$.name') AS node_name, first(json_extract_string(n, '$.type') ORDER BY node_index) AS node_type
  FROM n WHERE json_extract_string(n, '$.name') IS NOT NULL GROUP BY 1, 2)
SELECT a.node_type AS source_type, b.node_type AS target_type, count(*)::BIGINT AS edges, count(DISTINCT e.workflow_id)::BIGINT AS workflows
FROM e JOIN r a ON a.id = e.workflow_id AND a.node_name = e.source_node JOIN r b ON b.id = e.workflow_id AND b.node_name = e.target_node
WHERE a.node_type IS NOT NULL AND b.node_type IS NOT NULL GROUP BY 1, 2 ORDER BY edges DESC, source_type, target_type
