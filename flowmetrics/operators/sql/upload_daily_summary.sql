-- Per UTC day of submission, submissions by validation outcome.
WITH f AS (SELECT submission_id, count(DISTINCT file_name) AS n, min(file_name) AS nm FROM uploaded_files GROUP BY 1),
v AS (SELECT (s.submittedAt AT TIME ZONE 'UTC')::DATE AS day,
  CASE WHEN coalesce(f.n, 0) = 0 THEN 'missing_file' WHEN f.n > 1 THEN 'multiple_files'
       WHEN NOT ends_with(lower(f.nm), '.csv') THEN 'bad_extension' ELSE 'accepted' END AS status
  FROM form_submissions s LEFT JOIN f ON f.submission_id = s.submission_id)
SELECT day, count(*)::BIGINT AS submissions,
  count(*) FILTER (WHERE status = 'accepted')::BIGINT AS accepted,
  count(*) FILTER (WHERE status = 'missing_file')::BIGINT AS missing_file,
  count(*) FILTER (WHERE status = 'multiple_files')::BIGINT AS multiple_files,
  count(*) FILTER (WHERE status = 'bad_extension')::BIGINT AS bad_extension
FROM v GROUP BY day ORDER BY day
