-- Visible window rows as one univariate series per task target: item_id is the series key for
-- single-target tasks, else series_key || '_' || target_name; y is the target's value on context rows and
-- null on horizon rows; covariates are copied.
WITH m AS (__VISIBLE_INPUTS__),
t AS (SELECT task_id, len(target) AS n_targets, unnest(target) AS target_name FROM tasks)
SELECT m.task_id, m.window_idx,
       CASE WHEN t.n_targets = 1 THEN m.series_key ELSE m.series_key || '_' || t.target_name END AS item_id,
       m.series_key, t.target_name, m.segment, m.pos, m.ts,
       CASE WHEN m.segment = 'past' THEN
              CASE t.target_name WHEN 'value' THEN m.value WHEN 'volume' THEN m.volume END END AS y,
       m.price, m.promo, m.temperature, m.weather, m.region
FROM m JOIN t USING (task_id)
