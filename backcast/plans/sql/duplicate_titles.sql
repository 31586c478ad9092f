-- Datasets of non-priority sources duplicating a kept dataset of the same clean title.
WITH d AS (SELECT d.dataset_id, lower(trim(d.title)) AS clean_title, d.review_action, s.priority
           FROM datasets d LEFT JOIN sources s USING (source_id)),
m AS (
  SELECT c.dataset_id, c.clean_title,
         max(k.dataset_id) FILTER (WHERE k.priority IS NOT NULL) AS last_priority, min(k.dataset_id) AS first_match
  FROM d c JOIN d k ON k.clean_title = c.clean_title AND k.dataset_id <> c.dataset_id AND k.review_action = 'KEEP'
  WHERE c.priority IS NULL GROUP BY 1, 2)
SELECT dataset_id, clean_title, 'SKIP' AS action, coalesce(last_priority, first_match)::BIGINT AS canonical_id FROM m
