-- Nodes per workflow; NULL for missing or invalid documents, 1 for a bare object.
SELECT id, name, active, (CASE WHEN nodes IS NULL OR NOT json_valid(nodes) THEN NULL WHEN json_type(nodes::JSON) = 'ARRAY' THEN json_array_length(nodes::JSON) WHEN json_type(nodes::JSON) = 'OBJECT' THEN 1 END)::INTEGER AS node_count, createdAt, updatedAt FROM workflow_entity
ORDER BY node_count DESC NULLS LAST, id
