-- Trailing seven-day runs and success rate for each day of the look-back.
WITH r AS (SELECT finished, (startedAt AT TIME ZONE 'UTC')::DATE AS d FROM (SELECT DISTINCT * FROM execution_entity)
  WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 37 DAY AND startedAt < TIMESTAMPTZ '2024-06-01 00:00:00+00'),
days AS (SELECT unnest(generate_series((((TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY) AT TIME ZONE 'UTC')::DATE)::TIMESTAMP,
  (((TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC')::DATE)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day),
a AS (SELECT day, count(r.d)::BIGINT AS runs_7d, coalesce(sum(CASE WHEN r.finished = true THEN 1 ELSE 0 END), 0)::BIGINT AS successful_7d
  FROM days LEFT JOIN r ON r.d BETWEEN days.day - 6 AND days.day GROUP BY day)
SELECT day, runs_7d, successful_7d,
  CASE WHEN runs_7d = 0 THEN NULL ELSE ((20000 * successful_7d::HUGEINT + runs_7d) // (2 * runs_7d)) / 100.0 END::DOUBLE AS success_rate_7d
FROM a ORDER BY day
