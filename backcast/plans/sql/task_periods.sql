-- Seasonal period per task: its seasonality when above 1; else from its dataset's most common series
-- frequency label (ties: the smaller label): 'YE' or 'QE' 4, 'ME' 12, 'W' 52, whole days 365, and
-- otherwise max(1, round(86400 / gap_seconds)); a dataset without series keeps the seasonality.
WITH labels AS (__FREQUENCY_LABELS__),
owners AS (SELECT series_key, min(dataset_id) AS dataset_id FROM (__CLEAN_PANEL__) GROUP BY 1),
counts AS (
  SELECT o.dataset_id, l.freq, min(l.gap_seconds) AS gap_seconds, count(*) AS n
  FROM labels l JOIN owners o USING (series_key) GROUP BY 1, 2),
top AS (
  SELECT dataset_id, freq, gap_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, freq ASC) AS rn FROM counts)
  WHERE rn = 1)
SELECT t.task_id, p.freq,
       CASE WHEN t.seasonality > 1 THEN t.seasonality
            WHEN p.freq IS NULL THEN t.seasonality
            WHEN p.freq IN ('YE', 'QE') THEN 4
            WHEN p.freq = 'ME' THEN 12
            WHEN p.freq = 'W' THEN 52
            WHEN p.freq LIKE '%D' THEN 365
            ELSE greatest(1, round(86400.0 / p.gap_seconds)) END::INTEGER AS period
FROM tasks t LEFT JOIN top p USING (dataset_id)
