-- One row per node credential slot: the credential each node uses.
WITH w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id AS workflow_id, unnest(l) AS n FROM w),
s AS (SELECT workflow_id, n, unnest(json_keys(json_extract(n, '$.credentials'))) AS k FROM n WHERE json_type(n, '$.credentials') = 'OBJECT')
SELECT workflow_id, json_extract_string(n, '$.id') AS node_id, k AS credential_type,
  json_extract_string(n, '$.credentials."' || k || '".id') AS credential_id,
  json_extract_string(n, '$.credentials."' || k || '".name') AS credential_name
FROM s ORDER BY workflow_id, node_id, credential_type
