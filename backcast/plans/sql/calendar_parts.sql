-- Date parts of every grid-filled instant: hour, weekday (Monday 0), day of month, day of year, month, the
-- 0-based rank of the instant within its series, and yearly sine and cosine terms of the day of year.
WITH f AS (__GRID_FILL__)
SELECT series_key, ts, hour(ts)::INTEGER AS hour, ((dayofweek(ts) + 6) % 7)::INTEGER AS weekday,
       dayofmonth(ts)::INTEGER AS day_of_month, dayofyear(ts)::INTEGER AS day_of_year,
       month(ts)::INTEGER AS month,
       (row_number() OVER (PARTITION BY series_key ORDER BY ts) - 1)::BIGINT AS row_index,
       sin(2 * pi() * (dayofyear(ts) - 1) / 365.25) AS year_sin,
       cos(2 * pi() * (dayofyear(ts) - 1) / 365.25) AS year_cos
FROM f
