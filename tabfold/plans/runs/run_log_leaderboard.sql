-- Every logged run by its latest record, ranked within its family.
WITH latest AS (
    SELECT *, if(datapath ^@ 'non_outlier', 'non_outlier', 'full') AS family,
        count(*) OVER (PARTITION BY datapath) AS times_logged,
        [try_cast(regexp_extract(string_split(params, '''' || setting || ''': ')[2],
                                 '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE)
         FOR setting IN ['learning_rate', 'max_depth']] AS settings
    FROM (SELECT DISTINCT * FROM run_log)
    QUALIFY logged_at = max(logged_at) OVER (PARTITION BY datapath)
)
SELECT datapath, family, row_number() OVER (PARTITION BY family ORDER BY cv_score, datapath) AS "position",
    clf, cv_score, num_folds, strptime(logged_at, '%Y-%m-%d-%H-%M-%S') AS logged_at, times_logged,
    settings[1] AS learning_rate, settings[2] AS max_depth
FROM latest
