-- Connections whose source or target names no node of the same workflow (exact names).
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
names AS (SELECT DISTINCT id, json_extract_string(n, '$.name') AS node_name FROM (SELECT id, unnest(l) AS n FROM w) WHERE json_extract_string(n, '$.name') IS NOT NULL),
f AS (SELECT e.*, EXISTS (SELECT 1 FROM names m WHERE m.id = e.workflow_id AND m.node_name = e.source_node) AS src_ok,
  EXISTS (SELECT 1 FROM names m WHERE m.id = e.workflow_id AND m.node_name = e.target_node) AS tgt_ok FROM e)
SELECT workflow_id, source_node, output_index, target_node,
  CASE WHEN NOT src_ok AND NOT tgt_ok THEN 'both' WHEN NOT src_ok THEN 'source' ELSE 'target' END AS missing
FROM f WHERE NOT (src_ok AND tgt_ok) ORDER BY 1, 2, 3, 4
