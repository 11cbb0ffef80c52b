-- One row per workflow: recent runs, failure rate, mean duration, size, tag names and last run.
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM execution_entity)),
a AS (SELECT workflowId,
  count(*) FILTER (WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY) AS n,
  count(*) FILTER (WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY AND finished = false) AS f,
  sum(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000))) FILTER (WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY)::HUGEINT AS ds,
  count(((epoch_us(stoppedAt) // 1000000) - (epoch_us(startedAt) // 1000000))) FILTER (WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY)::HUGEINT AS dn,
  max(startedAt) AS last_execution FROM r GROUP BY workflowId),
t AS (SELECT b.workflowId, list_sort(list(DISTINCT g.name)) AS tag_names FROM (SELECT DISTINCT workflowId, tagId FROM workflows_tags_tag_entity) b
  JOIN tag_entity g ON g.id = b.tagId GROUP BY b.workflowId)
SELECT w.id, w.name, w.active, coalesce(a.n, 0)::BIGINT AS runs_30d,
  CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE ((20000 * a.f::HUGEINT + a.n) // (2 * a.n)) / 100.0 END::DOUBLE AS failure_rate_percent,
  CASE WHEN coalesce(a.dn, 0) = 0 THEN NULL ELSE sign(a.ds) * ((200 * abs(a.ds) + a.dn) // (2 * a.dn)) / 100.0 END::DOUBLE AS avg_duration_seconds,
  (CASE WHEN w.nodes IS NULL OR NOT json_valid(w.nodes) THEN NULL WHEN json_type(w.nodes::JSON) = 'ARRAY' THEN json_array_length(w.nodes::JSON) WHEN json_type(w.nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS node_count,
  coalesce(t.tag_names, []::VARCHAR[]) AS tag_names, a.last_execution
FROM workflow_entity w LEFT JOIN a ON a.workflowId = w.id LEFT JOIN t ON t.workflowId = w.id
ORDER BY runs_30d DESC, w.id
