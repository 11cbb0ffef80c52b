-- Runs, successes and failures per UTC day of start over the look-back.
SELECT (startedAt AT TIME ZONE 'UTC')::DATE AS execution_date, count(*)::BIGINT AS total_executions,
       sum(CASE WHEN finished = true THEN 1 ELSE 0 END)::BIGINT AS successful,
       sum(CASE WHEN finished = false THEN 1 ELSE 0 END)::BIGINT AS failed
FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
