-- Per dataset and instant of the clean panel: all series of the dataset in code-point order, and their values.
WITH clean AS (__CLEAN_PANEL__),
k AS (SELECT DISTINCT dataset_id, series_key FROM clean),
t AS (SELECT DISTINCT dataset_id, ts FROM clean)
SELECT dataset_id, ts, list(series_key ORDER BY series_key) AS series_keys, list(value ORDER BY series_key) AS "values"
FROM t JOIN k USING (dataset_id) LEFT JOIN clean USING (dataset_id, series_key, ts)
GROUP BY 1, 2
