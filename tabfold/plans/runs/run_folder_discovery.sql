-- What the folder of each run holds.
WITH oof AS (
    SELECT datapath, if(count(plain) > 0, 'oof_preds', 'oof_preds_with_non_outlier') AS oof_column, count(*) AS cards,
        coalesce(avg(plain), avg(patched)) AS mean
    FROM (
        SELECT DISTINCT datapath, card_id, CASE WHEN isfinite(oof_preds) THEN oof_preds END AS plain,
            CASE WHEN isfinite(oof_preds_with_non_outlier) THEN oof_preds_with_non_outlier END AS patched
        FROM run_oof
    )
    GROUP BY datapath
),
submitted AS (SELECT datapath, count(*) AS cards, avg(value) AS mean FROM {{submitted_values}} GROUP BY datapath)
SELECT datapath, score, oof_column, coalesce(oof.cards, 0) AS oof_cards, coalesce(submitted.cards, 0) AS submitted_cards,
    oof.mean AS oof_mean, submitted.mean AS submitted_mean
FROM (SELECT DISTINCT datapath, score FROM {{ranked_runs}})
LEFT JOIN oof USING (datapath)
LEFT JOIN submitted USING (datapath)
