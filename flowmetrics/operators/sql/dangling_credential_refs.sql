-- Node credential slots whose id is missing or names no stored credential.
WITH w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id AS workflow_id, unnest(l) AS n, unnest(range(len(l))) AS node_index FROM w),
s AS (SELECT workflow_id, node_index, n, unnest(json_keys(json_extract(n, '$.credentials'))) AS k FROM n WHERE json_type(n, '$.credentials') = 'OBJECT'),
c AS (SELECT workflow_id, node_index::INTEGER AS node_index, json_extract_string(n, '$.name') AS node_name, k AS credential_type,
  json_extract_string(n, '$.credentials."' || k || '".id') AS credential_id FROM s)
SELECT * FROM c WHERE credential_id IS NULL OR credential_id NOT IN (SELECT id FROM credentials_entity)
ORDER BY workflow_id, node_index, credential_type
