-- Runs and failures per ISO weekday and UTC hour of start.
SELECT isodow(startedAt AT TIME ZONE 'UTC')::INTEGER AS weekday, hour(startedAt AT TIME ZONE 'UTC')::INTEGER AS hour,
       count(*)::BIGINT AS runs, sum(CASE WHEN finished = false THEN 1 ELSE 0 END)::BIGINT AS failed
FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2 ORDER BY 1, 2
