-- New against earlier behaviour at the same merchants, per card.
WITH pairs AS {{pair_values}},
compared AS (
    SELECT card_id, place, [avg(n.x + h.x), stddev_samp(n.x + h.x),
                            avg(n.x / nullif(h.x, 0)), stddev_samp(n.x / nullif(h.x, 0))] AS entries
    FROM (FROM pairs WHERE source = 'new') n
    FULL JOIN (FROM pairs WHERE source = 'hist') h USING (card_id, merchant_id, place)
    GROUP BY card_id, place
)
SELECT card_id,
    e[1] AS pair_purchase_amount_mean,
    e[2] AS pair_purchase_amount_max,
    e[3] AS pair_purchase_amount_min,
    e[4] AS pair_purchase_amount_nunique,
    e[5] AS pair_purchase_amount_sum,
    e[6] AS pair_purchase_date_max,
    e[7] AS pair_purchase_date_min,
    e[8] AS pair_authorized_flag_mean,
    e[9] AS pair_month_diff_mean,
    e[10] AS pair_month_diff_max,
    e[11] AS pair_month_diff_min,
    e[12] AS pair_duration_mean,
    e[13] AS pair_duration_max,
    e[14] AS pair_duration_min,
    e[15] AS pair_amount_month_ratio_mean,
    e[16] AS pair_amount_month_ratio_max,
    e[17] AS pair_amount_month_ratio_min,
    e[18] AS pair_amount_month_ratio_var,
    e[19] AS pair_amount_month_lag_ratio_mean,
    e[20] AS pair_amount_month_lag_ratio_max,
    e[21] AS pair_amount_month_lag_ratio_min,
    e[22] AS pair_amount_month_lag_ratio_var,
    e[23] AS pair_subsector_id_count,
    e[24] AS pair_clv,
    e[25] AS pair_purchase_date_diff,
    e[26] AS pair_purchase_date_average,
    e[27] AS pair_purchase_date_uptonow,
    e[28] AS pair_purchase_date_uptomin
FROM (SELECT card_id, list(entries ORDER BY place) AS e FROM compared GROUP BY card_id)
