-- The cards that the base run submitted, with both runs' values and their outlier probability.
WITH chosen AS (
    FROM {{submitted_values}} JOIN {{ranked_runs}} USING (datapath) WHERE part = 'submission' AND place = 1
)
SELECT card_id, outlier_proba, base.value AS base, best.value AS best
FROM (FROM chosen WHERE family = 'base') base
LEFT JOIN (FROM chosen WHERE family = 'best') best USING (card_id)
LEFT JOIN outlier_scores USING (card_id)
WHERE EXISTS (FROM chosen WHERE family = 'best')
