-- Per workflow, nodes of each watched type.
WITH n AS (SELECT w.id, w.name, w.active, unnest(from_json(CASE json_type(w.nodes::JSON) WHEN 'ARRAY' THEN w.nodes::JSON WHEN 'OBJECT' THEN ('[' || w.nodes || ']')::JSON END, '["json"]')) AS n FROM workflow_entity w WHERE json_valid(w.nodes))
SELECT id, name, active, json_extract_string(n, '$.type') AS node_type, count(*)::BIGINT AS node_type_count
FROM n WHERE json_extract_string(n, '$.type') IN ('nodes-base.httpRequest', 'nodes-base.webhook', 'nodes-base.code')
GROUP BY 1, 2, 3, 4 ORDER BY name, node_type, id
