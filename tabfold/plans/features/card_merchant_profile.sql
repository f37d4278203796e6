-- The mean and spread of the merchant features over each card's purchases.
SELECT source, card_id, paired_rows,
    merchant_org_category_1_mean, merchant_org_category_1_std,
    merchant_org_category_4_mean, merchant_org_category_4_std,
    merchant_org_most_recent_sales_range_mean, merchant_org_most_recent_sales_range_std,
    merchant_org_most_recent_purchases_range_mean, merchant_org_most_recent_purchases_range_std,
    merchant_org_category_2_mean, merchant_org_category_2_std,
    merchant_org_avg_sales_lag3_mean, merchant_org_avg_sales_lag3_std,
    merchant_org_avg_purchases_lag3_mean, merchant_org_avg_purchases_lag3_std,
    merchant_org_avg_sales_lag3ratio_mean, merchant_org_avg_sales_lag3ratio_std,
    merchant_org_avg_sales_lag6_mean, merchant_org_avg_sales_lag6_std,
    merchant_org_avg_purchases_lag6_mean, merchant_org_avg_purchases_lag6_std,
    merchant_org_avg_sales_lag6ratio_mean, merchant_org_avg_sales_lag6ratio_std,
    merchant_org_avg_sales_lag12_mean, merchant_org_avg_sales_lag12_std,
    merchant_org_avg_purchases_lag12_mean, merchant_org_avg_purchases_lag12_std,
    merchant_org_avg_sales_lag12ratio_mean, merchant_org_avg_sales_lag12ratio_std
FROM (
    SELECT source, card_id, count(*) AS paired_rows,
        avg(COLUMNS('^merchant_org_.*')) AS "\0_mean", stddev_samp(COLUMNS('^merchant_org_.*')) AS "\0_std"
    FROM {{cleaned_purchases}} LEFT JOIN {{merchant_features}} USING (merchant_id)
    GROUP BY source, card_id
)
