-- The test and out-of-fold predictions patched at a probability of one half.
WITH runs AS (
    FROM {{ranked_runs}} WHERE part = 'submission' AND place = 1 AND family IS NOT NULL QUALIFY count(*) OVER () = 2
),
chosen AS (FROM {{oof_values}} JOIN runs USING (datapath))
SELECT 'test' AS split, card_id, if(outlier_proba > 0.5, 'best', 'base') AS source,
    if(outlier_proba > 0.5, best, base) AS prediction
FROM {{patchable_cards}}
UNION ALL
SELECT 'train', card_id, if(outlier_proba <= 0.5 AND base.datapath IS NOT NULL, 'base', 'best') AS source,
    if(source = 'base', base.value, best.value)
FROM (FROM chosen WHERE family = 'best') best
LEFT JOIN (FROM chosen WHERE family = 'base') base USING (card_id)
LEFT JOIN outlier_scores USING (card_id)
