-- Per-dataset weather vocabulary: null as '_NA_', codes rank texts by code point.
WITH c AS (__CLEAN_PANEL__),
g AS (SELECT dataset_id, coalesce(weather, '_NA_') AS weather, count(*) AS n_rows FROM c GROUP BY 1, 2)
SELECT dataset_id, weather, (row_number() OVER (PARTITION BY dataset_id ORDER BY weather COLLATE "C") - 1)::INTEGER AS code,
       n_rows
FROM g
