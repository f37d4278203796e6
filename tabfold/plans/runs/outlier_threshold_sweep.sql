-- What each of 21 thresholds would flag in test and score in train.
WITH chosen AS (FROM {{oof_values}} JOIN {{ranked_runs}} USING (datapath) WHERE part = 'oof' AND place = 1),
train AS (
    SELECT target, outlier_proba AS p, best.value AS best, base.value AS base
    FROM card_train JOIN (FROM chosen WHERE family = 'best' AND value IS NOT NULL) best USING (card_id)
    LEFT JOIN (FROM chosen WHERE family = 'base') base USING (card_id)
    LEFT JOIN outlier_scores USING (card_id)
),
test AS (SELECT outlier_proba AS p FROM card_test JOIN outlier_scores USING (card_id))
SELECT step, threshold, (SELECT count(*) FROM test WHERE p > threshold) AS flagged,
    (SELECT 100 * avg((p > threshold)::INTEGER) FROM test) AS flagged_percent,
    (SELECT sqrt(avg((if(base IS NOT NULL AND target >= -30 AND p <= threshold, base, best) - target) ** 2)) FROM train)
        AS patched_rmse
FROM (SELECT step, step / 20 AS threshold FROM range(21) steps(step))
