-- The mean for squared-error metrics, otherwise the 0.5 quantile.
SELECT f.task_id, f.model_name, f.window_idx, f.series_key, f.target_name, f.step,
       CASE WHEN upper(trim(t.eval_metric)) IN ('MSE', 'RMSE', 'RMSSE') THEN f.prediction
            WHEN len(f.quantiles) >= list_position(t.quantile_levels, 0.5) THEN f.quantiles[list_position(t.quantile_levels, 0.5)]
       END AS point
FROM forecasts f JOIN tasks t USING (task_id)
WHERE list_position(t.quantile_levels, 0.5) IS NOT NULL
