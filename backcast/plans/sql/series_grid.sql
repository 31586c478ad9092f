-- Every position p of every series grid (modal gap; calendar months and quarters keep the first
-- instant's day alignment) with its instant ts, as (series_key, p, ts).
WITH clean AS (__CLEAN_PANEL__),
gaps AS (SELECT series_key, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series_key ORDER BY ts)) AS g FROM clean),
modal AS (SELECT series_key, arg_min(g, (-n, g)) AS g FROM (
    SELECT series_key, g, count(*) AS n FROM gaps WHERE g IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
stats AS (SELECT series_key, min(ts) AS t0, max(ts) AS t1 FROM clean GROUP BY 1),
spec AS (
  SELECT s.*, m.g,
         CASE WHEN m.g BETWEEN 28 * 86400000000 AND 31 * 86400000000 THEN 1
              WHEN m.g BETWEEN 89 * 86400000000 AND 92 * 86400000000 THEN 3 ELSE 0 END AS months,
         (last_day(s.t0::DATE) = s.t0::DATE) AS month_end
  FROM stats s LEFT JOIN modal m USING (series_key)),
lens AS (
  SELECT *, CASE WHEN g IS NULL THEN 1
                 WHEN months > 0 THEN floor(((year(t1) - year(t0)) * 12 + month(t1) - month(t0)) / months) + 1
                 ELSE floor((epoch_us(t1) - epoch_us(t0)) / g) + 1 END::BIGINT AS L
  FROM spec),
positions AS (SELECT *, unnest(range(0, L)) AS p FROM lens),
grid AS (
  SELECT series_key, p,
         CASE WHEN months > 0 THEN
                CASE WHEN month_end THEN last_day((t0::DATE + to_months((p * months)::INTEGER))::DATE)::TIMESTAMP
                     ELSE (t0::DATE + to_months((p * months)::INTEGER))::TIMESTAMP END
                + (t0 - t0::DATE::TIMESTAMP)
              ELSE make_timestamp(epoch_us(t0) + p * coalesce(g, 0)) END AS ts
  FROM positions)
SELECT series_key, p, ts FROM grid
