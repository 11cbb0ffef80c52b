-- One row per node of every workflow's node list (a bare object is one node at index 0).
WITH w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id, unnest(l) AS n, unnest(range(len(l))) AS node_index FROM w)
SELECT id AS workflow_id, node_index::INTEGER AS node_index, json_extract_string(n, '$.id') AS node_id,
  json_extract_string(n, '$.name') AS node_name, json_extract_string(n, '$.type') AS node_type,
  TRY_CAST(json_extract(n, '$.typeVersion') AS DOUBLE) AS type_version,
  TRY_CAST(json_extract(n, '$.position[0]') AS DOUBLE) AS x, TRY_CAST(json_extract(n, '$.position[1]') AS DOUBLE) AS y,
  json_extract_string(n, '$.webhookId') AS webhook_id,
  CASE WHEN json_type(n, '$.parameters') = 'VARCHAR' THEN json_extract_string(n, '$.parameters') ELSE json_extract(n, '$.parameters')::VARCHAR END AS parameters
FROM n ORDER BY 1, 2
