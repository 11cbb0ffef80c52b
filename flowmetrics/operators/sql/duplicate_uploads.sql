-- Byte contents held by two or more uploaded files; empty files take no part.
WITH f AS (SELECT submission_id, modificationTime, sha256(content) AS sha256, octet_length(content)::BIGINT AS length
  FROM uploaded_files WHERE octet_length(content) > 0)
SELECT sha256, length, count(*)::BIGINT AS copies, count(DISTINCT submission_id)::BIGINT AS submissions,
  first(submission_id ORDER BY modificationTime, submission_id) AS first_submission_id
FROM f GROUP BY sha256, length HAVING count(*) >= 2 ORDER BY copies DESC, sha256
