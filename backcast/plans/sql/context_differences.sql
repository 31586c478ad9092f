-- Context differences of the task's first target at lag 1 and at the seasonality (once when equal):
-- y[pos] - y[pos - d], null when either value is null or pos - d falls before the context.
WITH r AS (__WINDOW_ROWS__),
tk AS (SELECT task_id, target[1] AS target_name, seasonality AS m FROM tasks),
past AS (
  SELECT r.task_id, r.window_idx, r.series_key, r.pos,
         CASE tk.target_name WHEN 'value' THEN r.value WHEN 'volume' THEN r.volume END AS y
  FROM r JOIN tk USING (task_id) WHERE r.segment = 'past'),
lags AS (SELECT DISTINCT task_id, d FROM (SELECT task_id, 1 AS d FROM tk UNION ALL SELECT task_id, m AS d FROM tk))
SELECT p.task_id, p.window_idx, p.series_key, p.pos, l.d::INTEGER AS d, p.y - q.y AS diff
FROM past p JOIN lags l USING (task_id)
LEFT JOIN past q ON q.task_id = p.task_id AND q.window_idx = p.window_idx AND q.series_key = p.series_key
                AND q.pos = p.pos - l.d
