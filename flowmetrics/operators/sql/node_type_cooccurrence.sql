-- Pairs of distinct node types used together in a workflow, with the number of such workflows.
WITH w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id, unnest(l) AS n FROM w),
t AS (SELECT DISTINCT id, json_extract_string(n, '$.type') AS type FROM n WHERE json_extract_string(n, '$.type') IS NOT NULL)
SELECT a.type AS type_a, b.type AS type_b, count(*)::BIGINT AS workflows
FROM t a JOIN t b ON a.id = b.id AND a.type < b.type GROUP BY 1, 2 ORDER BY workflows DESC, type_a, type_b
