-- Forecasts per series and step with one prediction column per target.
WITH f AS (SELECT DISTINCT * FROM forecasts)
SELECT task_id, model_name, window_idx, series_key, step, max(ts) AS ts,
       max(prediction) FILTER (WHERE target_name = 'value') AS value_prediction,
       max(prediction) FILTER (WHERE target_name = 'volume') AS volume_prediction
FROM f GROUP BY 1, 2, 3, 4, 5
