-- Every run's RMSE per fold, and its two cross-validation scores.
WITH errors AS (
    SELECT datapath, ('0x' || md5('42:' || card_id)[:8])::BIGINT % 5 AS fold, (value - target) ** 2 AS squared
    FROM {{oof_values}} JOIN card_train USING (card_id)
    WHERE value IS NOT NULL
)
SELECT datapath, fold, cards, rmse, avg(rmse) OVER (PARTITION BY datapath) AS mean_fold_rmse, pooled_rmse
FROM (SELECT datapath, fold, count(*) AS cards, sqrt(avg(squared)) AS rmse FROM errors GROUP BY ALL)
JOIN (SELECT datapath, sqrt(avg(squared)) AS pooled_rmse FROM errors GROUP BY ALL) USING (datapath)
