-- One-row run summary over the 30 days before the as-of time; copies of a run count once.
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY),
a AS (
  SELECT count(*)::BIGINT AS n,
         sum(CASE WHEN finished = true THEN 1 ELSE 0 END)::BIGINT AS ok,
         sum(CASE WHEN finished = false OR stoppedAt IS NULL THEN 1 ELSE 0 END)::BIGINT AS bad,
         sum(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::HUGEINT AS ds, count(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000)))::HUGEINT AS dn
  FROM r)
SELECT n AS total_executions, ok AS successful, bad AS failed,
       CASE WHEN n = 0 THEN NULL ELSE ((20000 * ok::HUGEINT + n) // (2 * n)) / 100.0 END::DOUBLE AS success_rate_percent,
       CASE WHEN dn = 0 THEN NULL ELSE sign(ds) * ((200 * abs(ds) + dn) // (2 * dn)) / 100.0 END::DOUBLE AS avg_duration_seconds
FROM a
