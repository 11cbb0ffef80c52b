-- Success rate per UTC day of start over the look-back.
WITH d AS (
  SELECT (startedAt AT TIME ZONE 'UTC')::DATE AS date, count(*)::BIGINT AS total,
         sum(CASE WHEN finished = true THEN 1 ELSE 0 END)::BIGINT AS successful
  FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1)
SELECT date, total, successful, (((20000 * successful::HUGEINT + total) // (2 * total)) / 100.0)::DOUBLE AS success_rate
FROM d ORDER BY date DESC
