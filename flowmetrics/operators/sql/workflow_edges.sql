-- One row per connection target entry: source node, channel, output port, target node and input.
WITH c AS (SELECT id, connections::JSON AS j FROM workflow_entity WHERE json_valid(connections) AND json_type(connections::JSON) = 'OBJECT'),
s AS (SELECT id, j, unnest(json_keys(j)) AS src FROM c),
ch AS (SELECT id, src, json_extract(j, '$."' || src || '"') AS sj FROM s),
cc AS (SELECT id, src, sj, unnest(json_keys(sj)) AS channel FROM ch WHERE json_type(sj) = 'OBJECT'),
ports AS (SELECT id, src, channel, from_json(json_extract(sj, '$."' || channel || '"'), '["json"]') AS pl FROM cc),
p AS (SELECT id, src, channel, unnest(pl) AS port, unnest(range(len(pl))) AS output_index FROM ports),
t AS (SELECT id, src, channel, output_index, unnest(from_json(port, '["json"]')) AS tj FROM p WHERE json_type(port) = 'ARRAY')
SELECT id AS workflow_id, src AS source_node, channel, output_index::INTEGER AS output_index,
  json_extract_string(tj, '$.node') AS target_node, json_extract_string(tj, '$.type') AS target_type,
  json_extract(tj, '$.index')::INTEGER AS input_index
FROM t WHERE json_type(tj) <> 'NULL' ORDER BY 1, 2, 3, 4
