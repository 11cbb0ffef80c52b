-- Daily run counts per trigger mode.
SELECT (startedAt AT TIME ZONE 'UTC')::DATE AS day,
  count(*) FILTER (WHERE mode = 'trigger')::BIGINT AS trigger,
  count(*) FILTER (WHERE mode = 'webhook')::BIGINT AS webhook,
  count(*) FILTER (WHERE mode = 'manual')::BIGINT AS manual,
  count(*) FILTER (WHERE mode = 'retry')::BIGINT AS retry,
  count(*) FILTER (WHERE mode = 'internal')::BIGINT AS internal,
  count(*) FILTER (WHERE mode = 'error')::BIGINT AS error,
  count(*) FILTER (WHERE mode = 'cli')::BIGINT AS cli,
  count(*) FILTER (WHERE mode = 'integrated')::BIGINT AS integrated,
  count(*) FILTER (WHERE mode IS NULL OR mode NOT IN ('trigger','webhook','manual','retry','internal','error','cli','integrated'))::BIGINT AS other_modes,
  count(*)::BIGINT AS total
FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1 ORDER BY 1
