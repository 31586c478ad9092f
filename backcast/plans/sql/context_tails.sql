-- The last K = 512 context values of the task's first target per eligible window and series, in position
-- order and left-padded with zeros; null values read 0, and observed is true exactly at non-null values.
WITH r AS (__WINDOW_ROWS__),
tk AS (SELECT task_id, target[1] AS target_name FROM tasks),
past AS (
  SELECT r.task_id, r.window_idx, r.series_key, r.pos,
         CASE tk.target_name WHEN 'value' THEN r.value WHEN 'volume' THEN r.volume END AS y,
         row_number() OVER (PARTITION BY r.task_id, r.window_idx, r.series_key ORDER BY r.pos DESC) AS back
  FROM r JOIN tk USING (task_id) WHERE r.segment = 'past'),
tail AS (
  SELECT task_id, window_idx, series_key,
         list(coalesce(y, 0.0) ORDER BY pos) AS v, list(y IS NOT NULL ORDER BY pos) AS o, count(*) AS n
  FROM past WHERE back <= 512 GROUP BY 1, 2, 3)
SELECT task_id, window_idx, series_key,
       list_concat(list_resize([]::DOUBLE[], 512 - n, 0.0), v) AS context,
       list_concat(list_resize([]::BOOLEAN[], 512 - n, false), o) AS observed,
       len(list_filter(o, lambda x: x))::INTEGER AS n_observed
FROM tail
