-- Distinct runs that break a rule, with the first rule they break.
WITH r AS (SELECT DISTINCT id, workflowId, finished, startedAt, stoppedAt FROM execution_entity),
c AS (SELECT id, workflowId, startedAt,
  CASE WHEN workflowId IS NULL THEN 'missing_workflow'
       WHEN NOT EXISTS (SELECT 1 FROM workflow_entity w WHERE w.id = r.workflowId) THEN 'unknown_workflow'
       WHEN finished IS NULL THEN 'unknown_status'
       WHEN startedAt > TIMESTAMPTZ '2024-06-01 00:00:00+00' THEN 'future_start'
       WHEN stoppedAt < startedAt THEN 'negative_duration' END AS reason FROM r)
SELECT * FROM c WHERE reason IS NOT NULL ORDER BY id
