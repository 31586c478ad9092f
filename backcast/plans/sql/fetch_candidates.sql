-- Catalog datasets still worth fetching for forecasting, with a priority tier.
WITH l AS (SELECT dataset_id, arg_max(lower(trim(status)), (attempted_at, retry_count)) AS status
           FROM downloads GROUP BY 1),
d AS (
  SELECT d.*, s.name AS source_name, coalesce(l.status, 'pending') AS st,
         list_transform(d.primary_tasks, lambda x: lower(trim(x))) AS tk
  FROM datasets d LEFT JOIN sources s USING (source_id) LEFT JOIN l USING (dataset_id))
SELECT dataset_id, title, source_name,
       CASE WHEN list_has_any(tk, ['forecasting', 'time series forecasting', 'probabilistic forecasting', 'anomaly detection']) THEN 1
            WHEN list_has_any(tk, ['regression', 'imputation', 'prediction']) THEN 2 ELSE 3 END AS priority_tier
FROM d
WHERE enrich_skip = false AND homepage IS NOT NULL AND homepage <> '' AND review_action = 'KEEP'
  AND NOT coalesce(starts_with(source_name, 'holdout_suite') OR starts_with(source_name, 'eval_suite'), false)
  AND st NOT IN ('success', 'running')
  AND coalesce(lower(dataset_origin) <> 'synthetic', true)
  AND NOT (len(tk) > 0 AND list_bool_and(list_transform(tk, lambda x: x IN ('classification', 'image classification', 'text classification',
      'object detection', 'language modeling', 'nlp', 'sentiment analysis', 'machine translation', 'question answering',
      'named entity recognition', 'text generation'))))
