-- True target values over the horizon of every eligible window, series and task target: step s reads
-- the grid instant at cutoff_pos + s - 1, null when the clean panel has no value there.
WITH w AS (__SERIES_WINDOWS__),
grid AS (__SERIES_GRID__),
clean AS (__CLEAN_PANEL__),
targets AS (SELECT task_id, horizon, unnest(target) AS target_name FROM tasks),
steps AS (
  SELECT w.task_id, w.window_idx, w.series_key, t.target_name, w.cutoff_pos,
         unnest(range(1, t.horizon + 1)) AS step
  FROM w JOIN targets t USING (task_id)
  WHERE w.eligible)
SELECT s.task_id, s.window_idx::INTEGER AS window_idx, s.series_key, s.target_name, s.step::INTEGER AS step,
       g.ts,
       CASE s.target_name WHEN 'value' THEN c.value WHEN 'volume' THEN c.volume END AS y
FROM steps s
JOIN grid g ON g.series_key = s.series_key AND g.p = s.cutoff_pos + s.step - 1
LEFT JOIN clean c ON c.series_key = s.series_key AND c.ts = g.ts
