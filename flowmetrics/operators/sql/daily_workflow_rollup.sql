-- Per UTC day and workflow id, all history.
SELECT (startedAt AT TIME ZONE 'UTC')::DATE AS day, workflowId, count(*)::BIGINT AS runs,
  sum(CASE WHEN finished = true THEN 1 ELSE 0 END)::BIGINT AS successful,
  sum(CASE WHEN finished = false THEN 1 ELSE 0 END)::BIGINT AS failed,
  count(stoppedAt)::BIGINT AS stopped_runs, coalesce(sum(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000))), 0)::BIGINT AS total_duration_seconds
FROM (SELECT DISTINCT * FROM execution_entity) GROUP BY 1, 2
