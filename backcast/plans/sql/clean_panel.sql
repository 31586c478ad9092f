-- Latest delivered row per (series_key, ts); ties on ingested_at go to the larger value, then to the
-- larger remaining columns in order; NaN is null.
WITH norm AS (
  SELECT series_key, dataset_id, ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         promo,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         weather, source_file, ingested_at
  FROM observations
)
SELECT series_key, dataset_id, ts, value, volume, price, promo, temperature, weather, source_file, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key, ts
                               ORDER BY ingested_at DESC, value DESC NULLS LAST, dataset_id DESC NULLS LAST,
                                        volume DESC NULLS LAST, price DESC NULLS LAST, promo DESC NULLS LAST,
                                        temperature DESC NULLS LAST, weather DESC NULLS LAST,
                                        source_file DESC NULLS LAST) AS rn
  FROM norm
) WHERE rn = 1
