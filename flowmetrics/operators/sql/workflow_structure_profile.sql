-- One structural profile per workflow: nodes, edges, distinct types, triggers, credential
-- slots and webhook nodes, and whether the node list is readable.
WITH c AS (SELECT id, connections::JSON AS j FROM workflow_entity WHERE json_valid(connections) AND json_type(connections::JSON) = 'OBJECT'),
s AS (SELECT id, j, unnest(json_keys(j)) AS src FROM c),
ch AS (SELECT id, src, json_extract(j, '$."' || src || '"') AS sj FROM s),
cc AS (SELECT id, src, sj, unnest(json_keys(sj)) AS channel FROM ch WHERE json_type(sj) = 'OBJECT'),
ports AS (SELECT id, src, channel, from_json(json_extract(sj, '$."' || channel || '"'), '["json"]') AS pl FROM cc),
p AS (SELECT id, src, channel, unnest(pl) AS port, unnest(range(len(pl))) AS output_index FROM ports),
t AS (SELECT id, src, channel, output_index, unnest(from_json(port, '["json"]')) AS tj FROM p WHERE json_type(port) = 'ARRAY'),
e AS (SELECT id AS workflow_id, src AS source_node, channel, output_index::INTEGER AS output_index,
  json_extract_string(tj, '$.node') AS target_node, json_extract_string(tj, '$.type') AS target_type,
  json_extract(tj, '$.index')::INTEGER AS input_index
FROM t WHERE json_type(tj) <> 'NULL'),
w AS (SELECT id, from_json(CASE json_type(nodes::JSON) WHEN 'ARRAY' THEN nodes::JSON WHEN 'OBJECT' THEN ('[' || nodes || ']')::JSON END, '["json"]') AS l
  FROM workflow_entity WHERE json_valid(nodes)),
n AS (SELECT id, n, json_extract_string(n, '$.type') AS t FROM (SELECT id, unnest(l) AS n FROM w)),
pn AS (SELECT id, count(*) AS node_count, count(DISTINCT t) AS distinct_types,
    count(CASE WHEN t LIKE '%Trigger' OR t LIKE '%trigger' OR t = 'nodes-base.webhook' THEN 1 END) AS trigger_nodes,
    sum(CASE WHEN json_type(n, '$.credentials') = 'OBJECT' THEN len(json_keys(json_extract(n, '$.credentials'))) ELSE 0 END) AS credential_slots,
    count(json_extract_string(n, '$.webhookId')) AS webhook_nodes FROM n GROUP BY id),
pe AS (SELECT workflow_id AS id, count(*) AS edge_count FROM e GROUP BY 1)
SELECT x.id, coalesce(pn.node_count, 0)::BIGINT AS node_count, coalesce(pe.edge_count, 0)::BIGINT AS edge_count,
  coalesce(pn.distinct_types, 0)::BIGINT AS distinct_types, coalesce(pn.trigger_nodes, 0)::BIGINT AS trigger_nodes,
  coalesce(pn.credential_slots, 0)::BIGINT AS credential_slots, coalesce(pn.webhook_nodes, 0)::BIGINT AS webhook_nodes,
  coalesce(CASE WHEN json_valid(x.nodes) THEN json_type(x.nodes::JSON) IN ('ARRAY', 'OBJECT') END, false) AS nodes_valid
FROM workflow_entity x LEFT JOIN pn ON pn.id = x.id LEFT JOIN pe ON pe.id = x.id ORDER BY x.id
