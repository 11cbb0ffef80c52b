-- The ten workflows whose recent runs stored the most payload characters.
WITH j AS (
  SELECT w.id, w.name, count(*)::BIGINT AS n, sum(length(e.data))::HUGEINT AS s, count(e.data)::HUGEINT AS k
  FROM workflow_entity w JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = w.id
  WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY w.id, w.name)
SELECT name AS workflow_name, n AS execution_count,
       CASE WHEN k = 0 THEN NULL ELSE ((200 * s + k) // (2 * k)) / 100.0 END::DOUBLE AS avg_data_size_bytes,
       CASE WHEN s IS NULL THEN NULL ELSE ((200 * s + 1048576) // (2 * 1048576)) / 100.0 END::DOUBLE AS total_data_size_mb
FROM j ORDER BY total_data_size_mb DESC NULLS LAST, id LIMIT 10
