-- Hourly means of sub-hourly series (modal gap below one hour) on a complete hourly grid per series;
-- n_points counts the clean-panel rows of a bucket, null values included.
WITH clean AS (__CLEAN_PANEL__),
modal AS (__MODAL_GAP__),
buckets AS (
  SELECT c.series_key, date_trunc('hour', c.ts) AS hour_start, avg(c.value) AS value, count(*) AS n_points
  FROM clean c JOIN modal m USING (series_key)
  WHERE m.g < 3600000000
  GROUP BY 1, 2),
spans AS (SELECT series_key, min(hour_start) AS h0, max(hour_start) AS h1 FROM buckets GROUP BY 1),
grid AS (
  SELECT series_key, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour_start FROM spans)
SELECT g.series_key, g.hour_start, b.value, coalesce(b.n_points, 0) AS n_points
FROM grid g LEFT JOIN buckets b USING (series_key, hour_start)
