-- The merged run table after the whole stream: one row per run id (copies of an id are equal).
SELECT DISTINCT id::BIGINT AS id, workflowId, finished, mode, startedAt, stoppedAt, waitTill, data FROM execution_entity ORDER BY id
