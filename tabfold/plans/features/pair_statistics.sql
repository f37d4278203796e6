-- The statistics per period, card and merchant.
SELECT source, card_id, merchant_id,
    avg(purchase_amount) AS purchase_amount_mean,
    max(purchase_amount) AS purchase_amount_max,
    min(purchase_amount) AS purchase_amount_min,
    count(DISTINCT purchase_amount) AS purchase_amount_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    epoch_us(max(purchase_date)) / 1e6 AS purchase_date_max,
    epoch_us(min(purchase_date)) / 1e6 AS purchase_date_min,
    avg(authorized_flag) AS authorized_flag_mean,
    avg(month_diff) AS month_diff_mean,
    max(month_diff) AS month_diff_max,
    min(month_diff) AS month_diff_min,
    avg(duration) AS duration_mean,
    max(duration) AS duration_max,
    min(duration) AS duration_min,
    avg(amount_month_ratio) AS amount_month_ratio_mean,
    max(amount_month_ratio) AS amount_month_ratio_max,
    min(amount_month_ratio) AS amount_month_ratio_min,
    var_samp(amount_month_ratio) * (amount_month_ratio_min < amount_month_ratio_max)::INTEGER AS amount_month_ratio_var,
    avg(amount_month_lag_ratio) AS amount_month_lag_ratio_mean,
    max(amount_month_lag_ratio) AS amount_month_lag_ratio_max,
    min(amount_month_lag_ratio) AS amount_month_lag_ratio_min,
    var_samp(amount_month_lag_ratio) * (amount_month_lag_ratio_min < amount_month_lag_ratio_max)::INTEGER
        AS amount_month_lag_ratio_var,
    count(subsector_id) AS subsector_id_count,
    subsector_id_count * purchase_amount_sum / nullif(month_diff_mean, 0) AS clv,
    floor((epoch_us(max(purchase_date)) - epoch_us(min(purchase_date))) / 86400e6)::BIGINT AS purchase_date_diff,
    purchase_date_diff / nullif(subsector_id_count, 0) AS purchase_date_average,
    floor((epoch_us(TIMESTAMP '2019-01-26') - epoch_us(max(purchase_date))) / 86400e6)::BIGINT AS purchase_date_uptonow,
    floor((epoch_us(TIMESTAMP '2019-01-26') - epoch_us(min(purchase_date))) / 86400e6)::BIGINT AS purchase_date_uptomin
FROM {{described_purchases}}
GROUP BY source, card_id, merchant_id
