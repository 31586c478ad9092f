-- Latest run per (dataset, model) with the first recorded training-overlap flag.
SELECT dataset_id, model_name,
       arg_max_null(training_time_s, (ran_at, run_id)) AS training_time_s,
       arg_max_null(inference_time_s, (ran_at, run_id)) AS inference_time_s,
       arg_max_null(num_forecasts, (ran_at, run_id)) AS num_forecasts,
       arg_max_null(lib_version, (ran_at, run_id)) AS lib_version,
       arg_max_null(status, (ran_at, run_id)) AS status, max(ran_at) AS ran_at,
       coalesce(arg_min(trained_on_this, (ran_at, run_id)) FILTER (WHERE trained_on_this IS NOT NULL), false) AS trained_on_this,
       count(*) AS run_count
FROM runs GROUP BY 1, 2
