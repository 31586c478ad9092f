-- Series count, rows, length statistics and null targets per dataset of the clean panel.
WITH c AS (__CLEAN_PANEL__),
per AS (SELECT dataset_id, series_key, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls
        FROM c GROUP BY 1, 2)
SELECT dataset_id, count(*) AS num_series, sum(n)::BIGINT AS num_rows, min(n) AS min_length,
       median(n)::DOUBLE AS median_length, avg(n) AS mean_length, max(n) AS max_length,
       sum(nulls)::BIGINT AS num_null_values, 2 AS num_targets, 4 AS num_covariates
FROM per GROUP BY 1
