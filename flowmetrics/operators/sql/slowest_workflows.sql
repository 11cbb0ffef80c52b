-- The ten workflows with the longest mean duration of stopped runs.
WITH j AS (
  SELECT w.id, w.name, count(*)::BIGINT AS n, sum(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::HUGEINT AS s, max(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::BIGINT AS hi, min(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::BIGINT AS lo
  FROM workflow_entity w JOIN (SELECT DISTINCT * FROM execution_entity) e ON e.workflowId = w.id
  WHERE e.startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND e.stoppedAt IS NOT NULL GROUP BY w.id, w.name HAVING count(*) >= 5)
SELECT id, name, n AS execution_count, (sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0)::DOUBLE AS avg_duration_seconds,
       hi AS max_duration_seconds, lo AS min_duration_seconds
FROM j ORDER BY avg_duration_seconds DESC, id LIMIT 10
