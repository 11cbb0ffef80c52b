-- Manifest of landed uploads: one row per accepted submission with its target path under the
-- landing root, whether it was written (paths that would leave the root are not), size and digest.
WITH f AS (SELECT submission_id, count(DISTINCT file_name)::BIGINT AS n, min(file_name) AS nm FROM uploaded_files GROUP BY 1),
a AS (SELECT s.submission_id, f.nm AS file_name FROM form_submissions s JOIN f ON f.submission_id = s.submission_id
  WHERE f.n = 1 AND ends_with(lower(f.nm), '.csv')),
m AS (SELECT a.submission_id, a.file_name, 'csv/' || a.submission_id || '/' || a.file_name AS target_path,
  octet_length(u.content)::BIGINT AS length, sha256(u.content) AS sha256
  FROM a JOIN uploaded_files u ON u.submission_id = a.submission_id AND u.file_name = a.file_name)
SELECT submission_id, target_path,
  NOT (list_contains(string_split(target_path, '/'), '..') OR starts_with(file_name, '/') OR starts_with(submission_id, '/')
       OR list_contains(string_split(submission_id, '/'), '..')) AS landed,
  length, sha256
FROM m ORDER BY submission_id
