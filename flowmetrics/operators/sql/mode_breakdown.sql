-- Volume and success rate per trigger mode over the look-back.
WITH m AS (
  SELECT mode, count(*)::BIGINT AS execution_count, sum(CASE WHEN finished = true THEN 1 ELSE 0 END)::BIGINT AS successful
  FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY mode)
SELECT mode, execution_count, successful,
       (((20000 * successful::HUGEINT + execution_count) // (2 * execution_count)) / 100.0)::DOUBLE AS success_rate_percent
FROM m ORDER BY execution_count DESC, mode NULLS FIRST
