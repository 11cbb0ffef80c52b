-- Credentials not edited in the 180 days before the as-of time, with the workflows and active
-- workflows whose node credential slots name them by id.
WITH n AS (SELECT w.id, w.active, unnest(from_json(CASE json_type(w.nodes::JSON) WHEN 'ARRAY' THEN w.nodes::JSON WHEN 'OBJECT' THEN ('[' || w.nodes || ']')::JSON END, '["json"]')) AS n FROM workflow_entity w WHERE json_valid(w.nodes)),
s AS (SELECT id AS workflow_id, active, unnest(json_keys(json_extract(n, '$.credentials'))) AS k, n FROM n WHERE json_type(n, '$.credentials') = 'OBJECT'),
r AS (SELECT DISTINCT workflow_id, active, json_extract_string(n, '$.credentials."' || k || '".id') AS cid FROM s)
SELECT c.id, c.name, c.type, c.updatedAt,
  ((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(c.updatedAt)) // 86400000000)::BIGINT AS days_since_update,
  count(r.workflow_id)::BIGINT AS workflows, count(CASE WHEN r.active THEN 1 END)::BIGINT AS active_workflows
FROM credentials_entity c LEFT JOIN r ON r.cid = c.id
WHERE c.updatedAt < TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 180 DAY
GROUP BY c.id, c.name, c.type, c.updatedAt ORDER BY active_workflows DESC, c.updatedAt, c.id
