-- Naive and seasonal naive MASE on the hot meter's hourly buckets, three daily windows and their mean.
WITH clean AS (
  SELECT * FROM (
    SELECT ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY series_key, ts ORDER BY ingested_at DESC,
                              CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM observations WHERE series_key = 'GRID-LOAD-TOTAL') WHERE rn = 1),
b AS (SELECT date_trunc('hour', ts) AS h, avg(value) AS v FROM clean GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(h) FROM b), (SELECT max(h) FROM b), INTERVAL 1 HOUR)) AS h),
s AS (SELECT row_number() OVER (ORDER BY g.h) - 1 AS pos, b.v FROM g LEFT JOIN b USING (h)),
n AS (SELECT count(*) AS L FROM s),
w AS (SELECT i AS window_idx, L - 24 * (3 - i) AS c FROM n, range(3) t(i)),
scale AS (
  SELECT w.window_idx, avg(abs(s1.v - s0.v)) AS sc
  FROM w JOIN s s1 ON s1.pos < w.c JOIN s s0 ON s0.pos = s1.pos - 24
  WHERE s1.v IS NOT NULL AND s0.v IS NOT NULL GROUP BY 1),
last AS (
  SELECT w.window_idx, arg_max(s.v, s.pos) AS lv FROM w JOIN s ON s.pos < w.c AND s.v IS NOT NULL GROUP BY 1),
steps AS (SELECT w.window_idx, w.c, k AS step FROM w, range(1, 25) t(k)),
pred AS (
  SELECT st.window_idx, st.step, y.v AS y, l.lv AS naive,
         coalesce(sp.v, l.lv) AS seasonal_naive
  FROM steps st
  JOIN last l USING (window_idx)
  LEFT JOIN s y ON y.pos = st.c + st.step - 1
  LEFT JOIN s sp ON sp.pos = st.c - 24 + (st.step - 1) % 24),
per AS (
  SELECT m.model_name, p.window_idx,
         avg(CASE WHEN sc.sc > 0 AND p.y IS NOT NULL
                  THEN abs(p.y - CASE WHEN m.model_name = 'naive' THEN p.naive ELSE p.seasonal_naive END) / sc.sc END) AS mase
  FROM pred p JOIN scale sc USING (window_idx)
  CROSS JOIN (VALUES ('naive'), ('seasonal_naive')) m(model_name)
  GROUP BY 1, 2)
SELECT model_name, window_idx::INTEGER AS window_idx, mase FROM per
UNION ALL
SELECT model_name, -1, CASE WHEN count(mase) = 3 THEN avg(mase) END FROM per GROUP BY 1
