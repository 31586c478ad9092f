-- Row counts per library version and whether it predates 0.6.0.
SELECT lib_version, count(*) AS n_rows,
       list_transform(string_split(lib_version, '.'), lambda x: x::INTEGER)[1:3] || [0, 0, 0][1:greatest(0, 3 - len(string_split(lib_version, '.')))]
         < [0, 6, 0] AS before_breaking
FROM summaries GROUP BY 1
