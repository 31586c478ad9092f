-- Rows of the first 50 series of each dataset, ordering ids as text.
WITH c AS (__CLEAN_PANEL__),
k AS (SELECT dataset_id, series_key, row_number() OVER (PARTITION BY dataset_id ORDER BY series_key) AS r
      FROM (SELECT DISTINCT dataset_id, series_key FROM c))
SELECT c.dataset_id, c.series_key, c.ts, c.value FROM c JOIN k USING (dataset_id, series_key) WHERE k.r <= 50
