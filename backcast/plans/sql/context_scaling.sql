-- Mean and population standard deviation of the non-null context values of every eligible window,
-- series and task target; scale is the deviation, or 1 when it is 0 or null.
WITH r AS (__WINDOW_ROWS__),
targets AS (SELECT task_id, unnest(target) AS target_name FROM tasks),
past AS (
  SELECT r.task_id, r.window_idx, r.series_key, t.target_name,
         CASE t.target_name WHEN 'value' THEN r.value WHEN 'volume' THEN r.volume END AS y
  FROM r JOIN targets t USING (task_id) WHERE r.segment = 'past'),
g AS (
  SELECT task_id, window_idx, series_key, target_name, avg(y) AS mean, stddev_pop(y) AS std
  FROM past GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN std IS NULL OR std = 0 THEN 1.0 ELSE std END AS scale FROM g
