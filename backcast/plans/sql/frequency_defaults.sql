-- Default horizon, seasonality and metric per dataset from its declared frequency text.
WITH f AS (SELECT dataset_id, regexp_replace(lower(declared_freq), '[- ]', '_', 'g') AS f FROM datasets)
SELECT dataset_id,
  (CASE WHEN contains(f, 'minutely') THEN 60 WHEN contains(f, '15_minutes') THEN 96 WHEN contains(f, 'hourly') THEN 24
        WHEN contains(f, 'daily') THEN 7 WHEN contains(f, 'weekly') THEN 4 WHEN contains(f, 'monthly') THEN 12
        WHEN contains(f, 'quarterly') THEN 4 WHEN contains(f, 'yearly') THEN 1 ELSE 12 END)::INTEGER AS horizon,
  (CASE WHEN contains(f, 'minutely') THEN 60 WHEN contains(f, '15_minutes') THEN 96 WHEN contains(f, 'hourly') THEN 24
        WHEN contains(f, 'daily') THEN 7 WHEN contains(f, 'weekly') THEN 52 WHEN contains(f, 'monthly') THEN 12
        WHEN contains(f, 'quarterly') THEN 4 WHEN contains(f, 'yearly') THEN 1 ELSE 1 END)::INTEGER AS seasonality,
  'MASE' AS eval_metric
FROM f
