-- Node-count statistics for active and inactive workflows.
WITH s AS (SELECT active, (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY' THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS nc FROM workflow_entity)
SELECT active, count(*)::BIGINT AS workflow_count,
       CASE WHEN count(nc) = 0 THEN NULL ELSE ((200 * sum(nc)::HUGEINT + count(nc)) // (2 * count(nc))) / 100.0 END::DOUBLE AS avg_node_count,
       min(nc)::INTEGER AS min_nodes, max(nc)::INTEGER AS max_nodes
FROM s GROUP BY active ORDER BY active
