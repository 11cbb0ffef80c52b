-- Workflows and mean node count in five size bands.
WITH s AS (SELECT (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY' THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS nc FROM workflow_entity),
b AS (SELECT nc, CASE WHEN nc = 0 THEN '0 nodes (empty)' WHEN nc BETWEEN 1 AND 5 THEN '1-5 nodes (simple)'
  WHEN nc BETWEEN 6 AND 10 THEN '6-10 nodes (moderate)' WHEN nc BETWEEN 11 AND 20 THEN '11-20 nodes (complex)'
  ELSE '20+ nodes (very complex)' END AS complexity_level FROM s)
SELECT complexity_level, count(*)::BIGINT AS workflow_count,
       CASE WHEN count(nc) = 0 THEN NULL ELSE ((200 * sum(nc)::HUGEINT + count(nc)) // (2 * count(nc))) / 100.0 END::DOUBLE AS avg_nodes_in_range
FROM b GROUP BY complexity_level ORDER BY avg_nodes_in_range NULLS LAST, complexity_level
