-- Every stored run row, repeats included, in the fixed run columns.
SELECT id::BIGINT AS id, workflowId, finished, mode, startedAt, stoppedAt, waitTill, data FROM execution_entity
