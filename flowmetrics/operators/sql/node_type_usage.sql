-- The twenty most used node types with occurrences and distinct workflows.
WITH n AS (SELECT w.id, w.name, w.active, unnest(from_json(CASE json_type(w.nodes::JSON) WHEN 'ARRAY' THEN w.nodes::JSON WHEN 'OBJECT' THEN ('[' || w.nodes || ']')::JSON END, '["json"]')) AS n FROM workflow_entity w WHERE json_valid(w.nodes))
SELECT json_extract_string(n, '$.type') AS node_type, count(*)::BIGINT AS usage_count, count(DISTINCT id)::BIGINT AS workflows_using
FROM n WHERE json_extract_string(n, '$.type') IS NOT NULL GROUP BY 1 ORDER BY usage_count DESC, node_type LIMIT 20
