-- Window rows as a forecaster may see them. Context rows keep the targets named by the task and every
-- covariate named as known or past-only; horizon rows keep only known covariates. region is the series'
-- latest attribute row (by updated_at, ties to the larger capacity, segment, region) when it is static.
WITH r AS (__WINDOW_ROWS__),
attrs AS (
  SELECT series_key, region FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key
                                 ORDER BY updated_at DESC NULLS LAST, capacity DESC NULLS LAST,
                                          segment DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM series_attrs) WHERE rn = 1),
t AS (
  SELECT task_id, target, coalesce(known_dynamic_columns, []) AS known,
         coalesce(past_dynamic_columns, []) AS past_only, coalesce(static_columns, []) AS statics
  FROM tasks)
SELECT r.task_id, r.window_idx, r.series_key, r.segment, r.pos, r.ts,
       CASE WHEN r.segment = 'past' AND list_contains(t.target, 'value') THEN r.value END AS value,
       CASE WHEN r.segment = 'past' AND list_contains(t.target, 'volume') THEN r.volume END AS volume,
       CASE WHEN list_contains(t.known, 'price')
                 OR (r.segment = 'past' AND list_contains(t.past_only, 'price')) THEN r.price END AS price,
       CASE WHEN list_contains(t.known, 'promo')
                 OR (r.segment = 'past' AND list_contains(t.past_only, 'promo')) THEN r.promo END AS promo,
       CASE WHEN list_contains(t.known, 'temperature')
                 OR (r.segment = 'past' AND list_contains(t.past_only, 'temperature')) THEN r.temperature END
         AS temperature,
       CASE WHEN list_contains(t.known, 'weather')
                 OR (r.segment = 'past' AND list_contains(t.past_only, 'weather')) THEN r.weather END AS weather,
       CASE WHEN list_contains(t.statics, 'region') THEN a.region END AS region
FROM r JOIN t USING (task_id)
LEFT JOIN attrs a USING (series_key)
