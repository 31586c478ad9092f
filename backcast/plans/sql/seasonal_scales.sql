-- In-context seasonal naive errors of every eligible window, series and task target: over pairs of grid
-- positions (t - m, t) inside [start_pos, cutoff_pos) with both values non-null, the mean absolute and
-- mean squared difference; null when no pair exists.
WITH w AS (__SERIES_WINDOWS__),
grid AS (__SERIES_GRID__),
clean AS (__CLEAN_PANEL__),
targets AS (SELECT task_id, seasonality AS m, unnest(target) AS target_name FROM tasks),
vals AS (
  SELECT g.series_key, g.p, c.value, c.volume
  FROM grid g JOIN clean c ON c.series_key = g.series_key AND c.ts = g.ts),
ctx AS (
  SELECT w.task_id, w.window_idx, w.series_key, t.target_name, t.m, w.start_pos, w.cutoff_pos
  FROM w JOIN targets t USING (task_id) WHERE w.eligible),
pairs AS (
  SELECT x.task_id, x.window_idx, x.series_key, x.target_name,
         CASE x.target_name WHEN 'value' THEN b.value WHEN 'volume' THEN b.volume END
       - CASE x.target_name WHEN 'value' THEN a.value WHEN 'volume' THEN a.volume END AS d
  FROM ctx x
  JOIN vals b ON b.series_key = x.series_key AND b.p >= x.start_pos AND b.p < x.cutoff_pos
  JOIN vals a ON a.series_key = x.series_key AND a.p = b.p - x.m AND a.p >= x.start_pos)
SELECT x.task_id, x.window_idx::INTEGER AS window_idx, x.series_key, x.target_name,
       avg(abs(p.d)) AS abs_scale, avg(p.d * p.d) AS sq_scale
FROM ctx x LEFT JOIN pairs p USING (task_id, window_idx, series_key, target_name)
GROUP BY 1, 2, 3, 4
