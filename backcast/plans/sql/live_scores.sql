-- Per task, model and target: forecast keys with one distinct row, those with a finite prediction and a
-- finite value in the clean panel, and the latter's mean absolute error and mean of prediction - value.
WITH clean AS (__CLEAN_PANEL__),
f AS (SELECT task_id, model_name, window_idx, series_key, target_name, step, any_value(ts) AS ts, first(prediction) AS p
      FROM (SELECT DISTINCT * FROM forecasts) GROUP BY ALL HAVING count(*) = 1),
j AS (SELECT f.*, CASE target_name WHEN 'value' THEN value WHEN 'volume' THEN volume END AS y
      FROM f LEFT JOIN clean USING (series_key, ts)),
e AS (SELECT *, CASE WHEN isfinite(p) AND isfinite(y) THEN p - y END AS error FROM j)
SELECT task_id, model_name, target_name, count(*) AS n_forecasts, count(error) AS n_scored,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM e GROUP BY 1, 2, 3
