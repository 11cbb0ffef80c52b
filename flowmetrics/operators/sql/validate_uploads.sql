-- One validation status per form submission.
WITH f AS (SELECT submission_id, count(DISTINCT file_name)::BIGINT AS n, min(file_name) AS nm FROM uploaded_files GROUP BY 1)
SELECT s.submission_id, coalesce(f.n, 0)::BIGINT AS file_count,
  CASE WHEN coalesce(f.n, 0) = 0 THEN 'missing_file' WHEN f.n > 1 THEN 'multiple_files'
       WHEN NOT ends_with(lower(f.nm), '.csv') THEN 'bad_extension' ELSE 'accepted' END AS status,
  CASE WHEN f.n = 1 THEN f.nm END AS file_name
FROM form_submissions s LEFT JOIN f ON f.submission_id = s.submission_id ORDER BY s.submission_id
