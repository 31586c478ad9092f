-- Every grid instant of every series (grid as for the rolling windows) with the clean-panel values at it;
-- filled marks inserted instants, and clean-panel rows off the grid are kept with filled false.
WITH clean AS (__CLEAN_PANEL__),
grid AS (__SERIES_GRID__)
SELECT g.series_key, g.ts, c.value, c.volume, c.series_key IS NULL AS filled
FROM grid g LEFT JOIN clean c USING (series_key, ts)
UNION ALL
SELECT c.series_key, c.ts, c.value, c.volume, false AS filled
FROM clean c ANTI JOIN grid g USING (series_key, ts)
