-- Per credential, workflows and node slots that reference it by id.
WITH n AS (SELECT w.id, w.name, w.active, unnest(from_json(CASE json_type(w.nodes::JSON) WHEN 'ARRAY' THEN w.nodes::JSON WHEN 'OBJECT' THEN ('[' || w.nodes || ']')::JSON END, '["json"]')) AS n FROM workflow_entity w WHERE json_valid(w.nodes)),
s AS (SELECT id AS workflow_id, unnest(json_keys(json_extract(n, '$.credentials'))) AS k, n FROM n WHERE json_type(n, '$.credentials') = 'OBJECT'),
r AS (SELECT workflow_id, json_extract_string(n, '$.credentials."' || k || '".id') AS cid FROM s)
SELECT c.id, c.name, c.type, count(DISTINCT r.workflow_id)::BIGINT AS workflows_using, count(r.cid)::BIGINT AS node_refs
FROM credentials_entity c LEFT JOIN r ON r.cid = c.id GROUP BY c.id, c.name, c.type ORDER BY workflows_using DESC, c.id
