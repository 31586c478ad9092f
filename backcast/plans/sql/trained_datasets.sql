-- Per task and model with forecasts: whether the model declares the task's dataset, by id, by title or as a copy of the same title.
WITH d AS (SELECT dataset_id, nullif(trim(regexp_replace(lower(title), '[ _-]+', ' ', 'g'), ' '), '') AS title FROM datasets),
s AS (SELECT model_name, dataset_id, nullif(trim(regexp_replace(lower(dataset_title), '[ _-]+', ' ', 'g'), ' '), '') AS title FROM training_sets),
p AS (SELECT DISTINCT f.task_id, f.model_name, t.dataset_id, d.title
      FROM forecasts f JOIN tasks t USING (task_id) LEFT JOIN d ON d.dataset_id = t.dataset_id),
m AS (SELECT task_id, model_name, CASE
        WHEN EXISTS (SELECT 1 FROM s WHERE s.model_name = p.model_name AND s.dataset_id = p.dataset_id) THEN 'id'
        WHEN EXISTS (SELECT 1 FROM s WHERE s.model_name = p.model_name AND s.title = p.title) THEN 'title'
        WHEN EXISTS (SELECT 1 FROM s JOIN d ON d.dataset_id = s.dataset_id
                     WHERE s.model_name = p.model_name AND d.title = p.title AND d.dataset_id <> p.dataset_id) THEN 'copy' END AS match
      FROM p)
SELECT task_id, model_name, match IS NOT NULL AS trained_on_this_dataset, match FROM m
