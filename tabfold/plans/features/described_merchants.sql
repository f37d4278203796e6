-- The merchant list as numbers, beside the raw size bands.
SELECT merchant_id, most_recent_sales_range AS sales_band, most_recent_purchases_range AS purchases_band,
    list_position(['N', 'Y'], category_1) - 1 AS merchant_org_category_1,
    list_position(['N', 'Y'], category_4) - 1 AS merchant_org_category_4,
    list_position(['A', 'B', 'C', 'D', 'E'], COLUMNS('^most_recent_.*')) - 1 AS "merchant_org_\0",
    category_2 AS merchant_org_category_2,
    COLUMNS('.*_lag3$') AS "merchant_org_\0",
    avg_sales_lag3 / nullif(avg_purchases_lag3, 0) AS merchant_org_avg_sales_lag3ratio,
    COLUMNS('.*_lag6$') AS "merchant_org_\0",
    avg_sales_lag6 / nullif(avg_purchases_lag6, 0) AS merchant_org_avg_sales_lag6ratio,
    COLUMNS('.*_lag12$') AS "merchant_org_\0",
    avg_sales_lag12 / nullif(avg_purchases_lag12, 0) AS merchant_org_avg_sales_lag12ratio
FROM (
    SELECT merchant_id, category_1, category_4, most_recent_sales_range, most_recent_purchases_range,
        CASE WHEN isfinite(COLUMNS('^(category_2|avg_.*)$')) THEN COLUMNS('^(category_2|avg_.*)$') END AS "\1"
    FROM merchants
)
