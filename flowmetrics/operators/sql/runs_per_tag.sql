-- Run volume and success per tag over thirty days, through the bridge.
WITH p AS (SELECT DISTINCT workflowId, tagId FROM workflows_tags_tag_entity),
r AS (SELECT * FROM (SELECT DISTINCT * FROM execution_entity) WHERE startedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY)
SELECT t.id AS tag_id, t.name AS tag_name, count(DISTINCT p.workflowId)::BIGINT AS workflows, count(*)::BIGINT AS runs,
       sum(CASE WHEN r.finished = true THEN 1 ELSE 0 END)::BIGINT AS successful
FROM p JOIN tag_entity t ON t.id = p.tagId JOIN r ON r.workflowId = p.workflowId
GROUP BY t.id, t.name ORDER BY runs DESC, tag_id
