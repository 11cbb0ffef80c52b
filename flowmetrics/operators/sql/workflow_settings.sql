-- Retention settings of the first fifty workflows by id that have settings; wrongly typed values are NULL.
WITH f AS (SELECT id, name, active, settings, json_valid(settings) AS ok FROM workflow_entity WHERE settings IS NOT NULL ORDER BY id LIMIT 50)
SELECT id, name, active,
  CASE WHEN ok AND json_type(settings::JSON, '$.saveDataErrorExecution') = 'VARCHAR' THEN json_extract_string(settings::JSON, '$.saveDataErrorExecution') END AS save_error_data,
  CASE WHEN ok AND json_type(settings::JSON, '$.saveDataSuccessExecution') = 'VARCHAR' THEN json_extract_string(settings::JSON, '$.saveDataSuccessExecution') END AS save_success_data,
  CASE WHEN ok AND json_type(settings::JSON, '$.saveManualExecutions') = 'BOOLEAN' THEN json_extract(settings::JSON, '$.saveManualExecutions')::BOOLEAN END AS save_manual_executions
FROM f ORDER BY id
