-- Host, file type and class of every catalog URL. file_ext is the lower-cased text after the last '.' of
-- the last path segment, keeping a '.gz' double suffix such as 'csv.gz' whole; url_type is 'direct' for
-- csv, tsv, json, parquet, zip, feather and csv.gz files, else 'doi' for hosts starting with 'doi.', else
-- 'other'.
WITH u AS (
  SELECT dataset_id,
         lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '')) AS host,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
  FROM datasets WHERE url IS NOT NULL),
s AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS seg FROM u),
e AS (
  SELECT dataset_id, host,
         CASE WHEN strpos(seg, '.') = 0 THEN NULL
              WHEN lower(seg) LIKE '%.gz' AND length(seg) - length(replace(seg, '.', '')) >= 2
                THEN lower(regexp_extract(seg, '([^.]*\.[^.]*)$', 1))
              ELSE lower(regexp_extract(seg, '([^.]*)$', 1)) END AS file_ext
  FROM s)
SELECT dataset_id, host, file_ext,
       CASE WHEN file_ext IN ('csv', 'tsv', 'json', 'parquet', 'zip', 'feather', 'csv.gz') THEN 'direct'
            WHEN host LIKE 'doi.%' THEN 'doi' ELSE 'other' END AS url_type
FROM e
