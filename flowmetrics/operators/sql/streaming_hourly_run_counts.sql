-- Runs and failures per UTC hour of start, runs after the as-of time left out; the final
-- state of the streaming counts once every row has arrived.
SELECT to_timestamp(((epoch_us(startedAt) // 3600000000) * 3600)::DOUBLE) AS window_start, count(*)::BIGINT AS runs,
  count(CASE WHEN finished = false THEN 1 END)::BIGINT AS failed
FROM (SELECT DISTINCT id, finished, startedAt FROM execution_entity) WHERE startedAt <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
GROUP BY 1 ORDER BY 1
