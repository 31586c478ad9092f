-- Scaled absolute error of each model's forecasts by region, segment and step: points, mean and share of the sum.
WITH truth AS (__HORIZON_TRUTH__),
scales AS (__SEASONAL_SCALES__),
f AS (SELECT task_id, model_name, window_idx, series_key, target_name, step, any_value(ts) AS ts, first(prediction) AS p
      FROM (SELECT DISTINCT * FROM forecasts) GROUP BY ALL HAVING count(*) = 1),
attrs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY updated_at DESC NULLS LAST, capacity DESC NULLS LAST,
                                                      segment DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM series_attrs) WHERE rn = 1),
points AS (
  SELECT model_name, coalesce(lower(trim(region)), '(none)') AS region, coalesce(lower(trim(segment)), '(none)') AS segment,
         step::VARCHAR AS step, abs(y - p) / abs_scale AS e
  FROM f JOIN truth USING (task_id, window_idx, series_key, target_name, step, ts)
  JOIN scales USING (task_id, window_idx, series_key, target_name) LEFT JOIN attrs USING (series_key)
  WHERE isfinite(p) AND y IS NOT NULL AND abs_scale > 0 AND isfinite(abs_scale)),
levels AS (
  SELECT model_name, 'region' AS dimension, region AS level, e FROM points UNION ALL
  SELECT model_name, 'segment', segment, e FROM points UNION ALL SELECT model_name, 'step', step, e FROM points)
SELECT model_name, dimension, level, count(*) AS n_points, avg(e) AS mean_error,
       sum(e) / nullif(sum(sum(e)) OVER (PARTITION BY model_name, dimension), 0) AS error_share
FROM levels GROUP BY 1, 2, 3
