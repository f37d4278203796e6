-- The cards' own features, with each code replaced by its outlier rate.
SELECT split, card_id, first_active_month, target, outliers, quarter(first_active_month) AS "quarter", elapsed_time,
    elapsed_time * COLUMNS('^feature_\d$') AS "days_\0",
    COLUMNS('^feature_\d$') / nullif(elapsed_time, 0) AS "days_\0_ratio",
    coalesce(list_sum(codes), 0)::BIGINT AS features_sum,
    list_avg(codes) AS features_mean,
    list_max(codes) AS features_max,
    list_min(codes) AS features_min,
    list_stddev_samp(codes) AS features_var,
    coalesce(list_product(codes), 1)::BIGINT AS features_prod,
    CASE WHEN c.feature_1 IS NOT NULL THEN avg(outliers) OVER (PARTITION BY c.feature_1) END AS feature_1,
    CASE WHEN c.feature_2 IS NOT NULL THEN avg(outliers) OVER (PARTITION BY c.feature_2) END AS feature_2,
    CASE WHEN c.feature_3 IS NOT NULL THEN avg(outliers) OVER (PARTITION BY c.feature_3) END AS feature_3
FROM (SELECT *, [feature_1, feature_2, feature_3] AS codes FROM {{all_cards}}) c
