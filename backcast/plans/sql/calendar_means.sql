-- Daily series (modal gap of one day) as weekly means ending on Sunday and month-end means. Buckets
-- without a non-null value are dropped; a series is kept per target frequency only with at least 2H
-- buckets (H = 8 for weeks, 6 for months).
WITH clean AS (__CLEAN_PANEL__),
modal AS (__MODAL_GAP__),
daily AS (SELECT c.* FROM clean c JOIN modal m USING (series_key) WHERE m.g = 86400000000),
buckets AS (
  SELECT 'W-SUN' AS target_freq, series_key,
         CAST(CAST(ts AS DATE) + CAST((7 - dayofweek(ts)) % 7 AS INTEGER) AS TIMESTAMP) AS ts,
         avg(value) AS value
  FROM daily GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'ME' AS target_freq, series_key, CAST(last_day(ts) AS TIMESTAMP) AS ts, avg(value) AS value
  FROM daily GROUP BY 1, 2, 3),
filled AS (SELECT * FROM buckets WHERE value IS NOT NULL),
sizes AS (SELECT target_freq, series_key, count(*) AS nb FROM filled GROUP BY 1, 2)
SELECT f.target_freq, f.series_key, f.ts, f.value
FROM filled f JOIN sizes s USING (target_freq, series_key)
WHERE s.nb >= CASE WHEN f.target_freq = 'W-SUN' THEN 16 ELSE 12 END
