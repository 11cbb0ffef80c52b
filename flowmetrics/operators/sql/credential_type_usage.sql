-- Per credential type: stored credentials, node slots with that key and workflows using it.
WITH w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id AS workflow_id, unnest(l) AS n FROM w),
s AS (SELECT workflow_id, unnest(json_keys(json_extract(n, '$.credentials'))) AS k FROM n WHERE json_type(n, '$.credentials') = 'OBJECT'),
st AS (SELECT type AS credential_type, count(*) AS credentials FROM credentials_entity GROUP BY 1),
sl AS (SELECT k AS credential_type, count(*) AS slot_refs, count(DISTINCT workflow_id) AS workflows_using FROM s GROUP BY 1)
SELECT coalesce(st.credential_type, sl.credential_type) AS credential_type, coalesce(st.credentials, 0)::BIGINT AS credentials,
  coalesce(sl.slot_refs, 0)::BIGINT AS slot_refs, coalesce(sl.workflows_using, 0)::BIGINT AS workflows_using
FROM st FULL OUTER JOIN sl ON st.credential_type = sl.credential_type ORDER BY slot_refs DESC, credential_type
