-- Per task and window: series kept and dropped for short context or horizon.
WITH w AS (__SERIES_WINDOWS__),
t AS (SELECT task_id, horizon AS H, coalesce(min_context_length, 1) AS min_ctx FROM tasks)
SELECT task_id, window_idx, count(*) AS num_series, count(*) FILTER (WHERE eligible) AS num_eligible,
       count(*) FILTER (WHERE cutoff_pos < min_ctx) AS num_short_context,
       count(*) FILTER (WHERE length - cutoff_pos < H) AS num_short_horizon,
       count(*) FILTER (WHERE eligible) = 0 AS empty
FROM w JOIN t USING (task_id) GROUP BY 1, 2
