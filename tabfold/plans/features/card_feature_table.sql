-- Every listed card with all its features; a part that a card lacks is all nulls.
WITH earlier AS (
    SELECT card_id, flatten([
        [subsector_id_nunique], [merchant_id_nunique], [merchant_category_id_nunique], month_nunique_mean_min_max,
        hour_nunique_mean_min_max, weekofyear_nunique_mean_min_max, [weekday_mean], day_nunique_mean_min,
        purchase_amount_sum_max_min_mean_var_skew, installments_sum_max_mean_var_skew, purchase_date_max_min,
        month_lag_max_min_mean_var_skew, month_diff_max_min_mean_var_skew, [authorized_flag_mean], [weekend_mean],
        category_1_2_3_mean, [card_id_size], [card_id_count], price_sum_mean_max_min_var, holiday_20171225_mean_sum,
        holiday_20170604_mean_sum, holiday_20170813_mean_sum, holiday_20171012_mean_sum, holiday_20170612_mean_sum,
        holiday_20171124_mean_sum, holiday_20180513_mean_sum, duration_mean_min_max_var_skew,
        amount_month_ratio_mean_min_max_var_skew, amount_month_lag_ratio_mean_min_max_var_skew,
        purchase_category_2_3_mean_mean, [purchase_authorized_flag_mean_mean], merchant_card_mean, merchant_card_std,
        [clv], purchase_date_diff_average_uptonow_uptomin
    ]) AS entries
    FROM {{hist_card_features}}
),
later AS (
    SELECT card_id, flatten([
        [subsector_id_nunique], [merchant_id_nunique], [merchant_category_id_nunique], month_mean_min_max,
        hour_nunique_mean_min_max, weekofyear_nunique_mean_min_max, weekday_mean_min_max, day_nunique_mean_min_max,
        purchase_amount_sum_max_min_mean_var_skew, installments_sum_max_mean_var_skew, purchase_date_max_min,
        month_lag_max_min_mean_var_skew, month_diff_mean_var_skew, [weekend_mean], category_1_2_3_mean,
        [card_id_size], [card_id_count], price_mean_max_min_var, holiday_20171225_mean_sum, holiday_20171012_mean_sum,
        holiday_20171124_mean_sum, holiday_20180513_mean_sum, duration_mean_min_max_var_skew,
        amount_month_ratio_mean_min_max_var_skew, amount_month_lag_ratio_mean_min_max_var_skew,
        purchase_category_2_3_mean_mean, [purchase_authorized_flag_mean_mean], merchant_card_mean, merchant_card_std,
        [clv], purchase_date_diff_average_uptonow_uptomin
    ]) AS entries
    FROM {{new_card_features}}
),
pairs AS (SELECT card_id, flatten(list_value(*COLUMNS('^pair_'))) AS entries FROM {{hist_new_pair_features}}),
combined AS (
    SELECT card_id, no_new_data, list_value(*COLUMNS(* EXCLUDE (split, card_id, no_new_data)))::DOUBLE[] AS entries
    FROM {{hist_new_combined_features}}
)
SELECT cards.*,
    coalesce(earlier.entries, repeat([NULL::DOUBLE], 137)) AS hist_values,
    coalesce(later.entries, repeat([NULL::DOUBLE], 129)) AS new_values,
    coalesce(pairs.entries, repeat([NULL::DOUBLE], 112)) AS pair_values,
    combined.entries AS combined_values,
    no_new_data
FROM {{card_base_features}} cards
LEFT JOIN earlier USING (card_id)
LEFT JOIN later USING (card_id)
LEFT JOIN pairs USING (card_id)
JOIN combined USING (card_id)
