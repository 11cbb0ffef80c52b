-- Workflows whose latest export differs from the stored definition in name, active flag or
-- node count (a missing value on one side counts as a difference).
WITH d AS (SELECT path, body::JSON AS j,
    try_strptime(regexp_extract(path, '(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 1), '%Y-%m-%d')::DATE AS export_date
  FROM workflow_exports WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
x AS (SELECT path, export_date, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.name') AS name,
    CASE WHEN json_type(j, '$.active') = 'BOOLEAN' THEN json_extract(j, '$.active')::BOOLEAN END AS active,
    CASE json_type(j, '$.nodes') WHEN 'ARRAY' THEN json_array_length(json_extract(j, '$.nodes')) WHEN 'OBJECT' THEN 1 ELSE 0 END AS nodes
  FROM d),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_date DESC NULLS LAST, path DESC) AS rk FROM x WHERE id IS NOT NULL),
s AS (SELECT id, name, active, (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY'
    THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS nodes FROM workflow_entity)
SELECT s.id, s.name AS stored_name, l.name AS export_name, s.active AS stored_active, l.active AS export_active,
  s.nodes AS stored_nodes, l.nodes::INTEGER AS export_nodes
FROM s JOIN l ON l.id = s.id AND l.rk = 1
WHERE s.name IS DISTINCT FROM l.name OR s.active IS DISTINCT FROM l.active OR s.nodes IS DISTINCT FROM l.nodes ORDER BY s.id
