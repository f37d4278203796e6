-- The features of each card's history.
SELECT
    card_id,
    subsectors AS subsector_id_nunique,
    merchants AS merchant_id_nunique,
    merchant_categories AS merchant_category_id_nunique,
    [s['month'][f] FOR f IN ['nunique', 'mean', 'min', 'max']] AS month_nunique_mean_min_max,
    [s['hour'][f] FOR f IN ['nunique', 'mean', 'min', 'max']] AS hour_nunique_mean_min_max,
    [s['weekofyear'][f] FOR f IN ['nunique', 'mean', 'min', 'max']] AS weekofyear_nunique_mean_min_max,
    s['weekday']['mean'] AS weekday_mean,
    [s['day'][f] FOR f IN ['nunique', 'mean', 'min']] AS day_nunique_mean_min,
    [s['purchase_amount'][f] FOR f IN ['sum', 'max', 'min', 'mean', 'var', 'skew']]
        AS purchase_amount_sum_max_min_mean_var_skew,
    [s['installments'][f] FOR f IN ['sum', 'max', 'mean', 'var', 'skew']] AS installments_sum_max_mean_var_skew,
    [s['purchase_date'][f] FOR f IN ['max', 'min']] AS purchase_date_max_min,
    [s['month_lag'][f] FOR f IN ['max', 'min', 'mean', 'var', 'skew']] AS month_lag_max_min_mean_var_skew,
    [s['month_diff'][f] FOR f IN ['max', 'min', 'mean', 'var', 'skew']] AS month_diff_max_min_mean_var_skew,
    s['authorized_flag']['mean'] AS authorized_flag_mean,
    s['weekend']['mean'] AS weekend_mean,
    [s['category_' || n]['mean'] FOR n IN [1, 2, 3]] AS category_1_2_3_mean,
    size AS card_id_size,
    size AS card_id_count,
    [s['price'][f] FOR f IN ['sum', 'mean', 'max', 'min', 'var']] AS price_sum_mean_max_min_var,
    [s['holiday_20171225'][f] FOR f IN ['mean', 'sum']] AS holiday_20171225_mean_sum,
    [s['holiday_20170604'][f] FOR f IN ['mean', 'sum']] AS holiday_20170604_mean_sum,
    [s['holiday_20170813'][f] FOR f IN ['mean', 'sum']] AS holiday_20170813_mean_sum,
    [s['holiday_20171012'][f] FOR f IN ['mean', 'sum']] AS holiday_20171012_mean_sum,
    [s['holiday_20170612'][f] FOR f IN ['mean', 'sum']] AS holiday_20170612_mean_sum,
    [s['holiday_20171124'][f] FOR f IN ['mean', 'sum']] AS holiday_20171124_mean_sum,
    [s['holiday_20180513'][f] FOR f IN ['mean', 'sum']] AS holiday_20180513_mean_sum,
    [s['duration'][f] FOR f IN ['mean', 'min', 'max', 'var', 'skew']] AS duration_mean_min_max_var_skew,
    [s['amount_month_ratio'][f] FOR f IN ['mean', 'min', 'max', 'var', 'skew']]
        AS amount_month_ratio_mean_min_max_var_skew,
    [s['amount_month_lag_ratio'][f] FOR f IN ['mean', 'min', 'max', 'var', 'skew']]
        AS amount_month_lag_ratio_mean_min_max_var_skew,
    [s['purchase_category_' || n || '_mean']['mean'] FOR n IN [2, 3]] AS purchase_category_2_3_mean_mean,
    s['purchase_authorized_flag_mean']['mean'] AS purchase_authorized_flag_mean_mean,
    merchant_card_mean,
    merchant_card_std,
    clv,
    recency AS purchase_date_diff_average_uptonow_uptomin
FROM {{card_statistics}}
WHERE source = 'hist'
