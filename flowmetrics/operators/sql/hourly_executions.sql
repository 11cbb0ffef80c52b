-- Runs and mean duration per UTC hour of day over the last seven days.
WITH h AS (
  SELECT hour(startedAt AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, count(*)::BIGINT AS execution_count,
         sum(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::HUGEINT AS ds, count(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::HUGEINT AS dn
  FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY GROUP BY 1)
SELECT hour_of_day, execution_count,
       CASE WHEN dn = 0 THEN NULL ELSE sign(ds) * ((200 * abs(ds) + dn) // (2 * dn)) / 100.0 END::DOUBLE AS avg_duration_seconds
FROM h ORDER BY 1
