-- Fewest edges from an entry node (no incoming edge from another node) to every node; NULL
-- when no entry reaches it. A breadth-first walk bounded by the workflow's vertex count.
WITH RECURSIVE c AS (SELECT id, connections::JSON AS j FROM workflow_entity WHERE json_valid(connections) AND json_type(connections::JSON) = 'OBJECT'),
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
v AS (SELECT id, node_name FROM names),
ed AS (SELECT DISTINCT e.workflow_id AS id, e.source_node AS s, e.target_node AS t FROM e
  JOIN v a ON a.id = e.workflow_id AND a.node_name = e.source_node JOIN v b ON b.id = e.workflow_id AND b.node_name = e.target_node),
nv AS (SELECT id, count(*) AS n FROM v GROUP BY id),
entry AS (SELECT id, node_name FROM v WHERE NOT EXISTS (SELECT 1 FROM ed WHERE ed.id = v.id AND ed.t = v.node_name AND ed.s <> v.node_name)),
walk(id, node, d) AS (SELECT id, node_name, 0 FROM entry
  UNION SELECT w.id, ed.t, w.d + 1 FROM walk w JOIN ed ON ed.id = w.id AND ed.s = w.node JOIN nv ON nv.id = w.id WHERE w.d < nv.n),
depth AS (SELECT v.id AS workflow_id, v.node_name, min(w.d)::INTEGER AS depth FROM v LEFT JOIN walk w ON w.id = v.id AND w.node = v.node_name
  GROUP BY v.id, v.node_name)
SELECT workflow_id, node_name, depth FROM depth ORDER BY workflow_id, node_name
