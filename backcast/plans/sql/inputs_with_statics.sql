-- Visible window rows with each series' latest static attributes (by updated_at, ties to the larger
-- capacity, then segment, then region, nulls lowest); past-only covariates are cleared on horizon rows.
WITH m AS (__VISIBLE_INPUTS__),
attrs AS (
  SELECT series_key, region, segment, capacity FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key
                                 ORDER BY updated_at DESC NULLS LAST, capacity DESC NULLS LAST,
                                          segment DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM series_attrs) WHERE rn = 1)
SELECT m.task_id, m.window_idx, m.series_key, m.pos, m.segment AS segment_kind, m.price, m.promo,
       CASE WHEN m.segment = 'future' THEN NULL ELSE m.temperature END AS temperature,
       CASE WHEN m.segment = 'future' THEN NULL ELSE m.weather END AS weather,
       a.region, a.segment, a.capacity
FROM m LEFT JOIN attrs a ON a.series_key = m.series_key
