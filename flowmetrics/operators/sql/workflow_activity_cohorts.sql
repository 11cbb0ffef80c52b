-- For workflows created in each UTC month: how many ran in the last thirty days and how often.
WITH r AS (SELECT workflowId, count(*) AS n FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1)
SELECT (date_trunc('month', w.createdAt AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS cohort_month, count(*)::BIGINT AS workflows,
  count(r.n)::BIGINT AS ran_recently, coalesce(sum(r.n), 0)::BIGINT AS recent_runs
FROM workflow_entity w LEFT JOIN r ON r.workflowId = w.id GROUP BY 1 ORDER BY 1
