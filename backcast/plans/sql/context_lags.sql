-- Lagged values of the task's first target at every context position. Per task window, n is the lower
-- median context length over eligible series minus m; lags 1, 2, 3, m and 2m (distinct) are kept when at
-- most min(n - 1, max(1, n - 10)), or [1] when none is; lag_value reads pos - lag inside the same context.
WITH r AS (__WINDOW_ROWS__),
tk AS (SELECT task_id, target[1] AS target_name, seasonality AS m FROM tasks),
past AS (
  SELECT r.task_id, r.window_idx, r.series_key, r.pos,
         CASE tk.target_name WHEN 'value' THEN r.value WHEN 'volume' THEN r.volume END AS y
  FROM r JOIN tk USING (task_id) WHERE r.segment = 'past'),
lens AS (
  SELECT task_id, window_idx, series_key, count(*) AS len,
         row_number() OVER (PARTITION BY task_id, window_idx ORDER BY count(*)) AS rn,
         count(*) OVER (PARTITION BY task_id, window_idx) AS k
  FROM past GROUP BY 1, 2, 3),
med AS (
  SELECT l.task_id, l.window_idx, l.len - tk.m AS n
  FROM lens l JOIN tk USING (task_id) WHERE l.rn = (l.k + 1) // 2),
cand AS (
  SELECT DISTINCT med.task_id, med.window_idx, med.n, c.lag
  FROM med JOIN tk USING (task_id),
       LATERAL (SELECT unnest([1, 2, 3, tk.m, 2 * tk.m]) AS lag) c),
kept AS (SELECT task_id, window_idx, lag FROM cand WHERE lag <= least(n - 1, greatest(1, n - 10))),
chosen AS (
  SELECT * FROM kept
  UNION ALL
  SELECT task_id, window_idx, 1 AS lag FROM med
  WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.task_id = med.task_id AND kept.window_idx = med.window_idx))
SELECT p.task_id, p.window_idx, p.series_key, p.pos, c.lag::INTEGER AS lag, q.y AS lag_value
FROM past p JOIN chosen c ON c.task_id = p.task_id AND c.window_idx = p.window_idx
LEFT JOIN past q ON q.task_id = p.task_id AND q.window_idx = p.window_idx AND q.series_key = p.series_key
                AND q.pos = p.pos - c.lag
