-- The even blend of the submissions of the two best runs without outliers.
WITH chosen AS (
    FROM {{submitted_values}} JOIN {{ranked_runs}} USING (datapath) WHERE part = 'submission' AND family = 'base'
)
SELECT card_id, 0.5 * a.value + 0.5 * b.value AS target
FROM (FROM chosen WHERE place = 1) a LEFT JOIN (FROM chosen WHERE place = 2) b USING (card_id)
