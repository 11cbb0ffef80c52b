-- Groups of two or more workflows with the same sorted list of node types (a missing type as '').
WITH w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id, unnest(l) AS n FROM w),
s AS (SELECT id, list_sort(list(coalesce(json_extract_string(n, '$.type'), ''))) AS signature FROM n GROUP BY id)
SELECT s.signature, count(*)::BIGINT AS workflow_count, list_sort(list(s.id)) AS workflow_ids,
  count(CASE WHEN e.active THEN 1 END)::BIGINT AS active_count
FROM s JOIN workflow_entity e ON e.id = s.id GROUP BY s.signature HAVING count(*) >= 2 ORDER BY workflow_count DESC, workflow_ids
