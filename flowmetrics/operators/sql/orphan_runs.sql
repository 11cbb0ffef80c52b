-- Runs of NULL or unknown workflow ids, per id value.
SELECT e.workflowId, count(*)::BIGINT AS runs, min(e.startedAt) AS first_started, max(e.startedAt) AS last_started
FROM (SELECT DISTINCT * FROM execution_entity) e WHERE e.workflowId IS NULL OR e.workflowId NOT IN (SELECT id FROM workflow_entity)
GROUP BY e.workflowId ORDER BY runs DESC, e.workflowId NULLS FIRST
