-- Integer cutoffs -24 and 5 and the timestamp cutoff 2024-06-01 resolved per series as counts of clean instants.
WITH clean AS (SELECT DISTINCT series_key, ts FROM observations),
per AS (SELECT series_key, count(*) AS L, count(*) FILTER (WHERE ts <= TIMESTAMP '2024-06-01 00:00:00') AS t0
        FROM clean GROUP BY 1)
SELECT series_key, '-24' AS cutoff, L AS length, least(greatest(L - 24, 0), L) AS cutoff_pos FROM per
UNION ALL SELECT series_key, '5', L, least(greatest(5, 0), L) FROM per
UNION ALL SELECT series_key, '2024-06-01 00:00:00', L, t0 FROM per
