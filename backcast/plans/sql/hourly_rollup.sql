-- Hourly counts and sums per series of rows not more than 24 h behind the max ts ingested strictly earlier.
WITH per AS (SELECT ingested_at, max(ts) AS mx FROM observations GROUP BY 1),
wm AS (SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM per),
kept AS (SELECT o.* FROM observations o JOIN wm USING (ingested_at)
         WHERE wm.w IS NULL OR o.ts >= wm.w - INTERVAL 24 HOUR)
SELECT series_key, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND isfinite(value)) AS n_values,
       sum(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND isfinite(value)) AS value_sum
FROM kept GROUP BY 1, 2
