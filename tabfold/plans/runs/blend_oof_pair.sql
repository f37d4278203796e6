-- The even blend of the two best runs' out-of-fold values.
WITH chosen AS (FROM {{oof_values}} JOIN {{ranked_runs}} USING (datapath) WHERE part = 'oof' AND family = 'best')
SELECT card_id, a.value AS pred_a, b.value AS pred_b, 0.5 * a.value + 0.5 * b.value AS blend,
    sqrt(avg((0.5 * a.value + 0.5 * b.value - target) ** 2) OVER ()) AS blend_rmse
FROM chosen a JOIN chosen b USING (card_id) JOIN card_train USING (card_id)
WHERE a.place = 1 AND b.place = 2
