-- Frequency label of each series with two or more instants from its modal gap g (microseconds):
-- 28-31 days 'ME', 89-92 days 'QE', 365 or 366 days 'YE', 7 days 'W', whole days below 28 'nD',
-- whole hours 'nh', whole minutes 'nmin', else whole seconds 'ns'.
WITH modal AS (__MODAL_GAP__)
SELECT series_key, (g // 1000000)::BIGINT AS gap_seconds,
       CASE WHEN g BETWEEN 28 * 86400000000 AND 31 * 86400000000 THEN 'ME'
            WHEN g BETWEEN 89 * 86400000000 AND 92 * 86400000000 THEN 'QE'
            WHEN g IN (365 * 86400000000, 366 * 86400000000) THEN 'YE'
            WHEN g = 7 * 86400000000 THEN 'W'
            WHEN g % 86400000000 = 0 AND g < 28 * 86400000000 THEN (g // 86400000000)::VARCHAR || 'D'
            WHEN g % 3600000000 = 0 THEN (g // 3600000000)::VARCHAR || 'h'
            WHEN g % 60000000 = 0 THEN (g // 60000000)::VARCHAR || 'min'
            ELSE (g // 1000000)::VARCHAR || 's' END AS freq
FROM modal
