-- Forecast rows (exact repeats once) packed per task, model, window, series and target when they cover
-- steps 1..horizon exactly once: predictions by step, and per task level j the list of element j of
-- every step's quantiles; null when the task has no levels or any step's quantiles are missing or of
-- another length.
WITH f AS (SELECT DISTINCT * FROM forecasts),
t AS (SELECT task_id, horizon AS h, coalesce(len(quantile_levels), -1) AS nl FROM tasks),
g AS (
  SELECT f.task_id, f.model_name, f.window_idx, f.series_key, f.target_name, t.h, t.nl,
         count(*) AS n, count(DISTINCT f.step) AS ns, min(f.step) AS mn, max(f.step) AS mx,
         list(f.prediction ORDER BY f.step) AS predictions, list(f.quantiles ORDER BY f.step) AS qs,
         bool_and(f.quantiles IS NOT NULL AND len(f.quantiles) = t.nl) AS q_ok
  FROM f JOIN t USING (task_id)
  GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT task_id, model_name, window_idx, series_key, target_name, predictions,
       CASE WHEN nl > 0 AND q_ok
            THEN list_transform(range(1, nl + 1), lambda j: list_transform(qs, lambda q: q[j])) END
         AS quantile_lists
FROM g WHERE n = h AND ns = h AND mn = 1 AND mx = h
