-- Context ('past', positions [start_pos, cutoff_pos)) and horizon ('future', [cutoff_pos, cutoff_pos + H))
-- grid rows of every eligible window and series, with the clean-panel columns at each grid instant.
WITH w AS (__SERIES_WINDOWS__),
grid AS (__SERIES_GRID__),
clean AS (__CLEAN_PANEL__),
t AS (SELECT task_id, horizon FROM tasks)
SELECT w.task_id, w.window_idx::INTEGER AS window_idx, w.series_key,
       CASE WHEN g.p < w.cutoff_pos THEN 'past' ELSE 'future' END AS segment, g.p AS pos, g.ts,
       c.value, c.volume, c.price, c.promo, c.temperature, c.weather
FROM w JOIN t USING (task_id)
JOIN grid g ON g.series_key = w.series_key AND g.p >= w.start_pos AND g.p < w.cutoff_pos + t.horizon
LEFT JOIN clean c ON c.series_key = g.series_key AND c.ts = g.ts
WHERE w.eligible
