-- Distinct workflows per tag.
SELECT t.name AS tag_name, count(DISTINCT b.workflowId)::BIGINT AS workflow_count
FROM tag_entity t JOIN workflows_tags_tag_entity b ON b.tagId = t.id
GROUP BY t.id, t.name ORDER BY workflow_count DESC, t.id
