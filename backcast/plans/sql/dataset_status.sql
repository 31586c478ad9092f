-- Latest download state, attempts and stored bytes per catalog dataset.
WITH l AS (
  SELECT dataset_id, arg_max_null(lower(trim(status)), (attempted_at, retry_count)) AS status,
         arg_max_null(file_size_bytes, (attempted_at, retry_count)) AS size,
         count(*) AS n_attempts, count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed_attempts
  FROM downloads GROUP BY 1)
SELECT d.dataset_id, s.name AS source_name, coalesce(l.status, 'pending') AS status,
       coalesce(l.n_attempts, 0)::BIGINT AS n_attempts, coalesce(l.failed_attempts, 0)::BIGINT AS failed_attempts,
       CASE WHEN l.status = 'success' THEN coalesce(l.size, 0) ELSE 0 END::BIGINT AS bytes
FROM datasets d LEFT JOIN sources s USING (source_id) LEFT JOIN l USING (dataset_id)
