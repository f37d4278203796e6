-- The runs of each prediction table, ranked by the score in their name within their family.
SELECT *, row_number() OVER (PARTITION BY part, family ORDER BY score NULLS LAST, datapath) AS place
FROM (
    SELECT part, datapath,
        CASE WHEN datapath ^@ 'non_outlier' THEN 'base' WHEN datapath ^@ 'subm_cv=' THEN 'best' END AS family,
        try_cast(regexp_extract(string_split(datapath, 'cv=')[2], '^[+-]?\d+(\.\d+)?') AS DOUBLE) AS score
    FROM (SELECT 'oof' AS part, datapath FROM run_oof UNION SELECT 'submission', datapath FROM run_submissions)
)
