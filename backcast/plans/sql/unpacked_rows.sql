-- Every packed row as long rows by list index. Rows are numbered per series_id by their timestamp list
-- (row_no from 0); index i pairs timestamp[i] with element i of every dynamic list, null where a list is
-- shorter. region and store_size repeat, and NaN stays NaN.
WITH numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY "timestamp" ASC NULLS FIRST) - 1)::INTEGER
              AS row_no
  FROM packed_series),
idx AS (SELECT *, unnest(range(0, len("timestamp"))) AS i FROM numbered)
SELECT series_id, row_no, i::BIGINT AS pos, "timestamp"[i + 1] AS "timestamp", target[i + 1] AS target,
       load_kw[i + 1] AS load_kw, promo[i + 1] AS promo, day_kind[i + 1] AS day_kind, region, store_size
FROM idx
