-- Workflows created per UTC month and how many are active now.
SELECT (date_trunc('month', createdAt AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS creation_month, count(*)::BIGINT AS workflows_created,
       sum(CASE WHEN active = true THEN 1 ELSE 0 END)::BIGINT AS currently_active
FROM workflow_entity GROUP BY 1 ORDER BY 1 DESC
