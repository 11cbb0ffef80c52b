-- Workflow ids holding at least one percent of all stored run rows.
SELECT workflowId, count(*)::BIGINT AS est_runs FROM execution_entity WHERE workflowId IS NOT NULL
GROUP BY workflowId HAVING count(*) >= 0.01 * (SELECT count(*) FROM execution_entity)
ORDER BY est_runs DESC, workflowId
