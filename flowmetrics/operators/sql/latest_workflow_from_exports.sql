-- One current row per exported workflow id: the export with the latest folder date, then the
-- greatest path, with the number of exports and of distinct names of that id.
WITH d AS (SELECT path, body::JSON AS j,
    try_strptime(regexp_extract(path, '(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 1), '%Y-%m-%d')::DATE AS export_date
  FROM workflow_exports WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
x AS (SELECT path, export_date, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.name') AS name,
    CASE WHEN json_type(j, '$.active') = 'BOOLEAN' THEN json_extract(j, '$.active')::BOOLEAN END AS active,
    json_extract_string(j, '$.versionId') AS version_id FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_date DESC NULLS LAST, path DESC) AS rk,
    count(*) OVER (PARTITION BY id) AS exports, count(DISTINCT name) OVER (PARTITION BY id) AS distinct_names
  FROM x WHERE id IS NOT NULL)
SELECT id, name, active, version_id, export_date, exports::BIGINT AS exports, distinct_names::BIGINT AS distinct_names
FROM r WHERE rk = 1 ORDER BY id
