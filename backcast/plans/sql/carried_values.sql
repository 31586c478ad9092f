-- Grid-filled series with each missing value carried forward from the latest earlier non-null value;
-- leading gaps take the series' first non-null value, and a series without any value gets 0.
WITH f AS (__GRID_FILL__)
SELECT series_key, ts,
       coalesce(value,
                last_value(value IGNORE NULLS) OVER (PARTITION BY series_key ORDER BY ts
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                first_value(value IGNORE NULLS) OVER (PARTITION BY series_key ORDER BY ts
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
                0.0) AS value_filled
FROM f
