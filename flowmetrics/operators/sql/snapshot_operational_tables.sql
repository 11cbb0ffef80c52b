-- The run snapshot: every stored run row with the UTC date of its start.
SELECT id::BIGINT AS id, workflowId, finished, mode, startedAt, stoppedAt, waitTill, data,
  (startedAt AT TIME ZONE 'UTC')::DATE AS start_date FROM execution_entity
