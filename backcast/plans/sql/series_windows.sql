-- Rolling windows of every task on each series grid (modal gap, calendar months/quarters, fixed steps).
WITH clean AS (SELECT DISTINCT series_key, dataset_id, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key, ts ORDER BY ingested_at DESC) rn FROM observations) WHERE rn = 1),
gaps AS (SELECT series_key, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series_key ORDER BY ts)) AS g FROM clean),
modal AS (SELECT series_key, arg_min(g, (-n, g)) AS g FROM (
    SELECT series_key, g, count(*) AS n FROM gaps WHERE g IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
stats AS (SELECT series_key, min(dataset_id) AS dataset_id, min(ts) AS t0, max(ts) AS t1 FROM clean GROUP BY 1),
spec AS (
  SELECT s.*, m.g,
         CASE WHEN m.g BETWEEN 28 * 86400000000 AND 31 * 86400000000 THEN 1
              WHEN m.g BETWEEN 89 * 86400000000 AND 92 * 86400000000 THEN 3 ELSE 0 END AS months
  FROM stats s LEFT JOIN modal m USING (series_key)),
lens AS (
  SELECT *, CASE WHEN g IS NULL THEN 1
                 WHEN months > 0 THEN floor(((year(t1) - year(t0)) * 12 + month(t1) - month(t0)) / months) + 1
                 ELSE floor((epoch_us(t1) - epoch_us(t0)) / g) + 1 END::BIGINT AS L
  FROM spec),
t AS (
  SELECT task_id, dataset_id, horizon AS H, num_windows AS W,
         coalesce(TRY_CAST(window_step_size AS BIGINT), horizon) AS S,
         coalesce(min_context_length, 1) AS min_ctx, max_context_length AS max_ctx,
         initial_cutoff
  FROM tasks),
tw AS (SELECT t.*, coalesce(TRY_CAST(initial_cutoff AS BIGINT), -H - (W - 1) * S) AS I, i AS window_idx
       FROM t, range(0, 1000) r(i) WHERE i < W),
j AS (
  SELECT tw.task_id, tw.window_idx::INTEGER AS window_idx, l.series_key, l.L AS length,
         least(greatest(l.L + tw.I + tw.window_idx * tw.S, 0), l.L)::BIGINT AS c, tw.max_ctx, tw.min_ctx, tw.H,
         l.t0, l.g, l.months, (last_day(l.t0::DATE) = l.t0::DATE) AS month_end
  FROM tw JOIN lens l USING (dataset_id))
SELECT task_id, window_idx, series_key, length,
       CASE WHEN max_ctx IS NULL THEN 0 ELSE greatest(c - max_ctx, 0) END::BIGINT AS start_pos,
       c AS cutoff_pos,
       CASE WHEN months > 0 THEN
              CASE WHEN month_end THEN last_day((t0::DATE + to_months((c * months)::INTEGER))::DATE)::TIMESTAMP
                   ELSE (t0::DATE + to_months((c * months)::INTEGER))::TIMESTAMP END
              + (t0 - t0::DATE::TIMESTAMP)
            ELSE make_timestamp(epoch_us(t0) + c * coalesce(g, 0)) END AS cutoff_ts,
       (c >= min_ctx AND length - c >= H) AS eligible
FROM j
