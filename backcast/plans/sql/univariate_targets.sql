-- One univariate row per clean-panel row and target.
WITH c AS (__CLEAN_PANEL__)
SELECT series_key || '_' || t.target_name AS new_id, series_key, t.target_name, ts,
       CASE WHEN t.target_name = 'value' THEN value ELSE volume END AS target, price, promo, temperature, weather
FROM c CROSS JOIN (VALUES ('value'), ('volume')) t(target_name)
