-- Most common gap in microseconds between consecutive distinct instants of each clean-panel series
-- (ties: the smaller gap), as (series_key, g).
WITH instants AS (SELECT DISTINCT series_key, ts FROM (__CLEAN_PANEL__)),
gaps AS (
  SELECT series_key, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY series_key ORDER BY ts) AS g
  FROM instants),
gap_counts AS (SELECT series_key, g, count(*) AS n FROM gaps WHERE g IS NOT NULL GROUP BY 1, 2)
SELECT series_key, g FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY n DESC, g ASC) AS rn FROM gap_counts)
WHERE rn = 1
